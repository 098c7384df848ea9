"""Sinks: ranked text reports and reusable count tables, and their readers.

A ranked report line is '<rank>: <word>, <count>'. Reports are small (at
most k lines per file), so each file is written by one task in rank order;
count tables are Parquet and written in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.functions.text import format_rank_line
from lexicount.runtime import path_exists

# Parses a report line back into its parts. A word never holds a space, so
# the last ', ' before the count ends it; (?s) lets it hold any other
# character, line separators such as U+2028 included.
RANK_LINE_PARTS = r"(?s)\A([0-9]+): (.*), ([0-9]+)\z"


def format_ranking(df: DataFrame, by: str | None = None) -> DataFrame:
    """([label,] rank, value) with value = '<rank>: <word>, <cnt>'."""
    keys = [by] if by else []
    return df.select(*keys, "rank", format_rank_line("rank", "word", "cnt").alias("value"))


def _refuse_existing(spark: SparkSession, path: str) -> None:
    if path_exists(spark, path):
        raise FileExistsError(f"output path already exists: {path}")


def write_ranking(df: DataFrame, path: str, by: str | None = None) -> None:
    """Write a ranking as text in rank order; refuses an existing path.

    by=None: one file for the whole ranking. by='label': one file per label
    under 'label=<value>/', each holding that label's lines in rank order.
    """
    spark = df.sparkSession
    _refuse_existing(spark, path)
    lines = format_ranking(df, by)
    if by is None:
        out = lines.coalesce(1).sortWithinPartitions("rank").select("value")
        out.write.mode("errorifexists").text(path)
    else:
        out = lines.repartition(by).sortWithinPartitions(by, "rank").select(by, "value")
        out.write.mode("errorifexists").partitionBy(by).text(path)


def read_ranking(spark: SparkSession, path: str, by: str | None = None) -> DataFrame:
    """Read ranking files back line by line: ([label,] line_no, value).

    Each file is read whole (it holds at most k lines), so line numbers are
    positions in the file whatever the split sizes.
    """
    schema = "value string" + (f", {by} string" if by else "")
    files = spark.read.schema(schema).text(path, wholetext=True)
    keys = [by] if by else []
    body = F.regexp_replace("value", r"\n\z", "")
    rows = files.select(*keys, F.posexplode(F.split(body, "\n", -1)).alias("line_no", "value")).where(
        F.col("value") != ""
    )
    return rows.select(*keys, (F.col("line_no") + 1).cast("bigint").alias("line_no"), "value")


def parse_ranking(lines: DataFrame) -> DataFrame:
    """Split '<rank>: <word>, <cnt>' values into rank, word and cnt columns."""
    keep = [c for c in lines.columns if c not in ("value", "line_no")]
    return lines.select(
        *keep,
        F.regexp_extract("value", RANK_LINE_PARTS, 1).cast("bigint").alias("rank"),
        F.regexp_extract("value", RANK_LINE_PARTS, 2).alias("word"),
        F.regexp_extract("value", RANK_LINE_PARTS, 3).cast("bigint").alias("cnt"),
    )


def write_counts(df: DataFrame, path: str, overwrite: bool = False, by: str | None = None) -> None:
    """Save a count table as Parquet; an existing path fails unless overwrite."""
    spark = df.sparkSession
    if not overwrite:
        _refuse_existing(spark, path)
    writer = df.write.mode("overwrite" if overwrite else "errorifexists")
    if by:
        writer = writer.partitionBy(by)
    writer.parquet(path)


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved count table back."""
    return spark.read.parquet(path)


def save_count_table(df: DataFrame, name: str, location: str, overwrite: bool = False) -> DataFrame:
    """Write a count table as a named external table at `location` and
    return the table as read back from the catalog."""
    spark = df.sparkSession
    if not overwrite:
        _refuse_existing(spark, location)
    (
        df.write.mode("overwrite" if overwrite else "errorifexists")
        .format("parquet")
        .option("path", location)
        .saveAsTable(name)
    )
    return spark.table(name)
