"""Loading the corpus store's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CORPUS_TABLES = (
    "text_files",
    "text_lines",
    "load_batches",
    "stop_lists",
    "scrub_patterns",
    "archived_counts",
    "legacy_reports",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table `name` stored as `<base>/<name>.parquet`."""
    return spark.read.parquet(table_path(base, name))
