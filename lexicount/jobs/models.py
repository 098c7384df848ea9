"""Learned models over document word counts: collection and language
classifiers, document clusters and topics.

Each job takes (spark, base) with base the folder of the store's tables.
Models are saved below the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.operators.classify import held_out_accuracy, naive_bayes, save_model
from lexicount.operators.counts import count_words
from lexicount.operators.tokens import Cleaning, clean_tokens
from lexicount.plans import reports
from lexicount.plans.corpus import CorpusStore
from lexicount.runtime import checkpoint_root, scratch_path, staged

N_FOLDS = 5
COLLECTIONS = ["drama", "verse", "letters", "chronicles", "sermons", "ballads"]
LANGUAGES = ["en", "de", "fr", "la"]


def _store(spark: SparkSession, base: str) -> CorpusStore:
    checkpoint_root(spark)
    return CorpusStore(spark, base)


def _file_features(store: CorpusStore, cleaning: Cleaning) -> tuple[DataFrame, DataFrame]:
    """(doc_counts keyed by file_id, visible files with at least one token).

    Every file is counted on its own, whatever its name, so that the text of a
    held-out file is in no other file's training counts.
    """
    tokens = clean_tokens(store.lines().select("file_id", "line"), cleaning)
    counts = staged(count_words(tokens, by="file_id").withColumnRenamed("file_id", "doc"), "file-words")
    with_tokens = counts.select(F.col("doc").alias("file_id")).distinct()
    files = store.files.where(~F.col("hidden")).join(with_tokens, "file_id", "left_semi")
    return counts, files.select("file_id", "collection", "lang")


def _classify(spark: SparkSession, counts: DataFrame, docs: DataFrame, classes: list[str], name: str,
              min_tokens: int | None = None) -> DataFrame:
    result = naive_bayes(counts, docs, N_FOLDS, classes=classes)
    preds = result.predictions.checkpoint(eager=True)
    eligible = None
    if min_tokens is not None:
        eligible = counts.groupBy("doc").agg(F.sum("cnt").alias("n")).where(F.col("n") >= min_tokens).select("doc")
    accuracy = held_out_accuracy(preds, eligible)
    save_model(result, scratch_path(spark, name), accuracy)
    return preds.select(F.col("doc").alias("file_id"), "label", "predicted")


def collection_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Predict each visible file's collection from its words ('punct',
    'english' cleaning); labelled files are predicted by a model trained
    without their fold (file_id mod 5)."""
    store = _store(spark, base)
    counts, files = _file_features(store, store.file_cleaning())
    docs = files.select(F.col("file_id").alias("doc"), F.col("collection").alias("label"),
                        F.pmod("file_id", F.lit(N_FOLDS)).alias("fold"))
    return _classify(spark, counts, docs, COLLECTIONS, "collection_model")


def language_identifier(spark: SparkSession, base: str) -> DataFrame:
    """Predict each visible file's language (en, de, fr, la) from its words,
    with no stop list; declared languages are trimmed and lowercased."""
    store = _store(spark, base)
    counts, files = _file_features(store, store.cleaning(stop=None, min_len=1, drop_ints=False))
    lang = F.lower(F.trim("lang"))
    docs = files.select(F.col("file_id").alias("doc"), lang.alias("label"),
                        F.pmod("file_id", F.lit(N_FOLDS)).alias("fold"))
    return _classify(spark, counts, docs, LANGUAGES, "language_model", min_tokens=20)


def topic_model(spark: SparkSession, base: str) -> DataFrame:
    """LDA topics over per-document counts (corpus rules): one row per
    document and topic with the topic's weight in the document and the
    topic's top words. The model is saved."""
    from lexicount.operators.topics import topic_model as fit_topics

    store = _store(spark, base)
    counts = reports.file_counts(store.lines(), store.corpus_cleaning()).checkpoint(eager=True)
    mix, words, model = fit_topics(counts, k=8)
    model.save(scratch_path(spark, "topic_model"))
    tops = words.groupBy("topic").agg(F.sort_array(F.collect_list(F.struct("rank", "word"))).alias("w")).select(
        "topic", F.col("w.word").alias("top_words"))
    return mix.join(F.broadcast(tops), "topic").select(
        "file_name", F.col("topic").cast("bigint"), "weight", "top_words")


def file_clusters(spark: SparkSession, base: str) -> DataFrame:
    """KMeans clusters (k=6) of documents by L2-normalised tf-idf profiles,
    with each cluster's size and top terms. The model is saved."""
    from lexicount.operators.topics import clusters

    store = _store(spark, base)
    counts = reports.file_counts(store.lines(), store.corpus_cleaning()).checkpoint(eager=True)
    assigned, model = clusters(counts, k=6)
    model.save(scratch_path(spark, "cluster_model"))
    return assigned
