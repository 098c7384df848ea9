"""Ranking operators: full sorts, global top-k and per-group top-k.

Ranks are row numbers: ties get consecutive numbers and a list is cut at
exactly k, even inside a tie. The order is cnt descending, then word
ascending in binary (code-point) order, then any extra tie-break columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Spark applies a partial WindowGroupLimit before the shuffle up to this k.
WINDOW_GROUP_LIMIT = 1000

# Buckets per group for an exact two-level top-k when k is above the limit.
TOPK_SALT_BUCKETS = 64


def rank_order(score: str = "cnt", word: str = "word", tie: Sequence[str] = ()) -> list[Column]:
    return [F.col(score).desc(), F.col(word).asc(), *[F.col(t).asc() for t in tie]]


def sort_counts(counts: DataFrame, score: str = "cnt", word: str = "word") -> DataFrame:
    """The whole table ranked: rank, word, cnt, delivered in rank order.

    No task sees the whole table: a range-partitioned sort numbers rows
    within each partition, the sorted rows are checkpointed to the shared
    checkpoint folder (fixing the partition boundaries and cutting lineage),
    and each partition's offset is the row count of the partitions before it.
    """
    cols = [c for c in counts.columns if c not in (score, word)]
    ordered = (
        counts.orderBy(*rank_order(score, word))
        .withColumn("_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    local_bits = 33
    part = F.shiftright("_id", local_bits)
    local = F.col("_id").bitwiseAND(F.lit((1 << local_bits) - 1))
    sizes = ordered.groupBy(part.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    ranked = ordered.join(F.broadcast(offsets), part == F.col("_pid")).select(
        (F.col("_offset") + local + 1).cast("bigint").alias("rank"), word, score, *cols
    )
    return ranked.sortWithinPartitions("rank")


def top_k(
    df: DataFrame,
    k: int = 100,
    by: str | Sequence[str] | None = None,
    score: str = "cnt",
    word: str = "word",
    tie: Sequence[str] = (),
) -> DataFrame:
    """The first k rows overall or per group, numbered from 1.

    Global: a TakeOrderedAndProject keeps k rows per task and merges them,
    then the k survivors are numbered. Per group: row_number over the group;
    for k up to WINDOW_GROUP_LIMIT Spark cuts each group to k rows before the
    shuffle, and above it the rows are first cut per (group, hash bucket),
    so no task ever receives a whole hot group.
    """
    order = rank_order(score, word, tie)
    keep = [c for c in df.columns]
    if by is None:
        cut = df.orderBy(*order).limit(k)
        ranked = cut.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
        return ranked.select("rank", *keep)
    keys = [by] if isinstance(by, str) else list(by)
    src = df
    if k > WINDOW_GROUP_LIMIT:
        bucket = F.pmod(F.xxhash64(F.col(word), *[F.col(t) for t in tie]), F.lit(TOPK_SALT_BUCKETS))
        per_bucket = Window.partitionBy(*keys, "_b").orderBy(*order)
        src = (
            df.withColumn("_b", bucket)
            .withColumn("_r", F.row_number().over(per_bucket))
            .where(F.col("_r") <= k)
            .drop("_r", "_b")
        )
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = src.withColumn("rank", F.row_number().over(w).cast("bigint")).where(F.col("rank") <= k)
    rest = [c for c in keep if c not in keys]
    return ranked.select(*keys, "rank", *rest)
