"""Count operators: word counts, merges of partial counts, token totals.

All counts are 64-bit. groupBy counts run as a partial (map-side) and a final
hash aggregate, so a hot word costs one row per map task in the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _keys(by: str | Sequence[str] | None) -> list[str]:
    if by is None:
        return []
    return [by] if isinstance(by, str) else list(by)


def count_words(tokens: DataFrame, by: str | Sequence[str] | None = None, word: str = "word") -> DataFrame:
    """Occurrences of each word, optionally per group: [by...,] word, cnt."""
    keys = _keys(by) + [word]
    return tokens.groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt"))


def merge_counts(*tables: DataFrame, by: str | Sequence[str] | None = None, word: str = "word") -> DataFrame:
    """Sum already-counted rows by key: [by...,] word, cnt (64-bit, no wrap).

    Every input row is added, repeated keys and exact repeated rows included;
    zero counts are kept. Rolling per-document counts up with by=None gives
    the corpus count.
    """
    keys = _keys(by) + [word]
    merged = tables[0].select(*keys, "cnt")
    for t in tables[1:]:
        merged = merged.unionByName(t.select(*keys, "cnt"))
    return merged.groupBy(*keys).agg(F.sum(F.col("cnt").cast("bigint")).cast("bigint").alias("cnt"))


def token_total(tokens: DataFrame) -> DataFrame:
    """One row: input_words, the number of token rows."""
    return tokens.agg(F.count(F.lit(1)).alias("input_words"))


def count_total(counts: DataFrame) -> DataFrame:
    """One row: input_words, the sum of cnt of a count table."""
    return counts.agg(F.coalesce(F.sum("cnt"), F.lit(0)).cast("bigint").alias("input_words"))
