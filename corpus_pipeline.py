"""From raw documents to token ids in five stages.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's docs. All but the last
return the columns of documents, whatever they are called. Null and empty texts
fail the quality rules; rows that repeat a doc_id or have none are handled one by
one in every stage; an empty table gives an empty result.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.llm import bpe, line_dedup, mixing, near_dups, quality
from lexicount.runtime import session_settings, staged
from lexicount.sources.tables import load_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Whole texts go to Python in batches of so many. Spark's default of 10,000 takes
# some 100 MB more memory for each task, and far more with long texts.
TEXT_SETTINGS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}


def _in_small_batches(spark: SparkSession, texts: Callable[[], DataFrame], name: str) -> DataFrame:
    """The rows of texts(), written here, since the settings hold for no later
    write."""
    with session_settings(spark, TEXT_SETTINGS):
        return staged(texts(), name)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return _in_small_batches(spark, lambda: quality.good_documents(docs), "good-documents")


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that many documents share; n_chars follows the text."""
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row")
    rows = docs.select("doc_id", "text", others)
    changed = _in_small_batches(spark, lambda: line_dedup.without_shared_lines(rows), "shortened-texts")
    length = F.when(F.col("n_dropped") > 0, F.char_length("text").cast("long")).otherwise(F.col("row.n_chars"))
    new = {"text": F.col("text"), "n_chars": length.alias("n_chars")}
    return changed.select(*[new.get(c, F.col("row")[c].alias(c)) for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, that with the smallest
    id."""
    return near_dups.without_near_copies(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for."""
    return mixing.mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the digest of what they decode to."""
    ranks = bpe.read_ranks(os.environ["TOKENIZER_DIR"])
    return _in_small_batches(spark, lambda: bpe.encode_documents(docs, ranks), "encoded-texts")


STAGES: list[tuple[str, Stage]] = [
    ("quality", keep_good_documents),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", keep_one_of_each_group),
    ("mixing", mix_to_weights),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
