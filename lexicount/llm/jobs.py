"""Each operator applied to the tables of a folder, as (spark, folder) jobs."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.llm import alignment, archives, bpe, line_dedup, mixing, near_dups, packing, pii, quality, search, sharding, toxicity, vectors
from lexicount.runtime import scratch_path, staged
from lexicount.sources.tables import load_table, table_path

SHARDS = 40
# Documents whose id has this remainder modulo 3, by the CRC-32 of its decimal
# digits, are kept out of training to measure the toxicity scores.
HELD_OUT_REMAINDER = 1


def _sha256(column: str) -> Column:
    return F.sha2(F.col(column).cast("binary"), 256)


def find_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the spans found
    by strict rules, and all spans with those that the learned selector adds."""
    docs = load_table(spark, sf_dir, "documents")
    found = pii.personal_data(docs, pii.learn_selector(docs))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", _sha256("base").alias("base_sha256"), "spans")


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's shard and slot in a reproducible shuffle over 40
    shards of equal row counts."""
    placed = sharding.shuffled_shards(spark, table_path(sf_dir, "documents"), SHARDS)
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def pack_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as packed token sequences of 4096 ids."""
    ranks = bpe.read_ranks(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return packing.packed_sequences(load_table(spark, sf_dir, "documents"), ranks)


def mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a mix of 1.5 times the corpus takes,
    with sources weighing 5, 2 and 1 in turn."""
    mixed = mixing.mixed_copies(load_table(spark, sf_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document. A third of the documents is held out from
    learning, whether labelled or not."""
    docs, labels = load_table(spark, sf_dir, "documents"), load_table(spark, sf_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == HELD_OUT_REMAINDER, F.lit(False))
    lexicon = toxicity.learn_lexicon(docs, labels.where(~held_out))
    return toxicity.toxicity_scores(docs, lexicon).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def judge_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts of every document and whether it passes."""
    verdicts = quality.quality_verdicts(load_table(spark, sf_dir, "documents"))
    return verdicts.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 10 vectors with the highest inner products for every hundredth one."""
    return vectors.top_products(load_table(spark, sf_dir, "embeddings"))


def group_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_dups.near_duplicate_groups(load_table(spark, sf_dir, "documents"))


def drop_shared_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the lines it shares with others."""
    kept = line_dedup.without_shared_lines(load_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", _sha256("text").alias("kept_sha256"))


def encode_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document and digests of its ids and of the text
    decoded from them."""
    ranks = bpe.read_ranks(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    encoded = bpe.encode_documents(load_table(spark, sf_dir, "documents"), ranks)
    return encoded.select("doc_id", "n_tokens", _sha256("ids").alias("ids_sha256"), "decoded_sha256")


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page as a WARC record, written to archives in the shared folder and
    read back from there. Pages with equal html point to one of them."""
    records = archives.with_originals(load_table(spark, sf_dir, "pages"))
    written = archives.write_archives(records, scratch_path(spark, "web-archives"))

    def page(record: str) -> Column:
        return F.expr(f"try_cast(split_part({record}, ':', 3) as bigint)")

    return archives.read_archives(written, payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def search_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 50 best-matching documents for every benchmark item, to find where
    its text may have leaked into the corpus."""
    return search.ranked_documents(load_table(spark, sf_dir, "documents"), load_table(spark, sf_dir, "benchmark"))


def align_tokenizers(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece model correspond in
    every document, with corpus-wide counts of the linked ids."""
    models = alignment.read_models(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    aligned = alignment.aligned_documents(load_table(spark, sf_dir, "documents"), *models)
    digest = F.when(F.col("groups") == "", "").otherwise(_sha256("groups"))
    stored = staged(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned-tokens")
    return alignment.with_link_counts(stored).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
