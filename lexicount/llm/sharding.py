"""Shuffled shards without a shuffle: a keyed Feistel permutation of global row
numbers gives every row its place, computed from its number alone.

Row numbers come from the files themselves (rows of earlier files plus the
row's place in its own file), so reading the table again, on any cluster,
gives the same shards. All work is in Spark's own expressions and no row
moves.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicount.runtime import small_side, staged

ROUNDS = 6


def numbered_rows(spark: SparkSession, path: str) -> tuple[DataFrame, int]:
    """The Parquet table at `path` with a column `row_number` from 0 without
    gaps, and the number of its rows.

    Rows are numbered file by file in the order of the files' paths. One
    count per file is all that is gathered, as many rows as Spark's own
    listing of the table has. A column of that name in the table is replaced.
    """
    rows = spark.read.parquet(path).drop("row_number")
    files = staged(
        rows.groupBy(F.col("_metadata.file_path").alias("__file")).agg(F.count("*").alias("n")),
        "file-rows",
    )
    earlier = Window.orderBy("__file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("__file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("__start"))
    total = files.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    joined = rows.select(
        "*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__at")
    ).join(small_side(starts), "__file")
    numbered = joined.withColumn("row_number", F.col("__start") + F.col("__at"))
    return numbered.drop("__file", "__start", "__at"), total


def _permute_once(df: DataFrame, column: str, n: int, seed: int) -> DataFrame:
    """Send `column` through the Feistel rounds over a grid that holds n cells
    or slightly more. The halves take turns in adding a keyed hash of the
    other one, each modulo its own side of the grid."""
    height = max(1, math.isqrt(max(0, n - 1)) + 1)
    width = max(1, -(-n // height))
    df = df.withColumns({
        "__high": F.expr(f"{column} div {width}"),
        "__low": F.col(column) % width,
    })
    for k in range(ROUNDS):
        moved, other, side = ("__high", "__low", height) if k % 2 == 0 else ("__low", "__high", width)
        added = F.pmod(F.xxhash64(F.lit(seed), F.lit(k), F.col(other)), F.lit(side))
        df = df.withColumn(moved, (F.col(moved) + added) % side)
    return df.withColumn(column, F.col("__high") * width + F.col("__low")).drop("__high", "__low")


def _cells(n: int) -> int:
    height = max(1, math.isqrt(max(0, n - 1)) + 1)
    return height * max(1, -(-n // height))


def longest_walk(spark: SparkSession, n: int, seed: int) -> int:
    """How often the permutation must be applied at most until every number
    below n has landed below n again.

    Only the fewer than sqrt(n) + 1 surplus cells of the grid can lengthen a
    walk, so following those, until all have left the surplus, gives the
    exact bound.
    """
    if n == 0:
        return 1
    steps, outside = 1, spark.range(n, _cells(n)).select(F.col("id").alias("p"))
    while outside.limit(1).count():
        steps += 1
        outside = staged(_permute_once(outside, "p", n, seed).where(F.col("p") >= n), "surplus")
    return steps


def permuted(df: DataFrame, column: str, n: int, seed: int) -> DataFrame:
    """Replace the numbers 0..n-1 in `column` by a keyed permutation of them.

    Cycle walking: a number that lands in the surplus of the grid is sent
    through the rounds again until it is back in range.
    """
    for step in range(longest_walk(df.sparkSession, n, seed)):
        if step == 0:
            df = _permute_once(df, column, n, seed)
        else:
            df = _permute_once(df.withColumn("__walk", F.col(column)), "__walk", n, seed)
            df = df.withColumn(column, F.when(F.col(column) >= n, F.col("__walk")).otherwise(F.col(column)))
            df = df.drop("__walk")
    return df


def shuffled_shards(spark: SparkSession, path: str, shards: int, seed: int = 1) -> DataFrame:
    """The table at `path` with each row's `shard` (0 to shards - 1) and `slot`
    in it (from 0 without gaps).

    Shard sizes differ by one row at most. The same files, shard count and
    seed give the same places; the text of a row plays no part, so nulls,
    empty texts and repeated rows are dealt like any others, and an empty
    table gives an empty result. Columns named shard, slot or row_number in
    the table are replaced.
    """
    rows, n = numbered_rows(spark, path)
    placed = permuted(rows.drop("shard", "slot").withColumn("__place", F.col("row_number")), "__place", n, seed)
    return placed.withColumns({
        "shard": (F.col("__place") % shards).cast("int"),
        "slot": F.expr(f"__place div {shards}"),
    }).drop("__place")
