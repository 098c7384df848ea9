"""Report jobs over a corpus store folder.

Each job takes (spark, base), where base is the folder holding the store's
tables, and returns a DataFrame. Jobs that write output write below the
shared checkpoint folder (spark.checkpoint.dir) and return the rows read
back from what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.operators.counts import count_words, token_total
from lexicount.operators.ranking import sort_counts, top_k
from lexicount.operators.tokens import Cleaning, clean_tokens
from lexicount.plans import reports
from lexicount.plans.corpus import CorpusStore, normalised_lang, with_file_attributes
from lexicount.plans.publishing import PublishedReports
from lexicount.runtime import broadcast_if_small, checkpoint_root, scratch_path, small_side, staged
from lexicount.sources.lines import committed_batches
from lexicount.sources.sinks import read_ranking, save_count_table, write_ranking

K = 100


def _store(spark: SparkSession, base: str) -> CorpusStore:
    checkpoint_root(spark)
    return CorpusStore(spark, base)


def corpus_top_words(spark: SparkSession, base: str) -> DataFrame:
    """Corpus report (k=100, 'punct', 'english', min_len 3, no integers),
    written as one ranked text file; returns the rows read back."""
    store = _store(spark, base)
    report = reports.corpus_report(store.lines(), store.corpus_cleaning(), K)
    return reports.write_corpus_report(report, scratch_path(spark, "corpus_top_words"))


def corpus_top_words_plain(spark: SparkSession, base: str) -> DataFrame:
    """Corpus report with no scrub patterns and no stop list."""
    store = _store(spark, base)
    return reports.corpus_top_words(store.lines(), Cleaning(min_len=3, drop_ints=True), K)


def file_top_words(spark: SparkSession, base: str) -> DataFrame:
    """Per-file report ('punct', 'english', no length or integer filter),
    one ranked text file per label; returns the rows read back."""
    store = _store(spark, base)
    ranking = reports.file_top_words(store.lines(), store.file_cleaning(), K)
    return reports.write_file_report(ranking, scratch_path(spark, "file_top_words"))


def file_top_words_filtered(spark: SparkSession, base: str) -> DataFrame:
    """Per-file report with the corpus length and integer filters."""
    store = _store(spark, base)
    return reports.file_top_words(store.lines(), store.corpus_cleaning(), K)


def frequency_report(spark: SparkSession, base: str) -> DataFrame:
    """Both reports from one corpus read, under one new output folder."""
    store = _store(spark, base)
    return reports.frequency_report(
        store.lines(), scratch_path(spark, "frequency_report"), store.file_cleaning(), k=K
    )


def word_counts(spark: SparkSession, base: str) -> DataFrame:
    """Full corpus count table under the corpus report's rules."""
    store = _store(spark, base)
    return reports.corpus_counts(store.lines(), store.corpus_cleaning())


def word_counts_by_file(spark: SparkSession, base: str) -> DataFrame:
    """Full per-document count table under the per-file report's rules."""
    store = _store(spark, base)
    return reports.file_counts(store.lines(), store.file_cleaning())


def kept_token_total(spark: SparkSession, base: str) -> DataFrame:
    """input_words: tokens kept by the corpus report's rules."""
    store = _store(spark, base)
    return token_total(clean_tokens(store.lines(), store.corpus_cleaning()))


def sort_by_count_desc(spark: SparkSession, base: str) -> DataFrame:
    """The whole vocabulary ranked, in rank order."""
    store = _store(spark, base)
    return sort_counts(reports.corpus_counts(store.lines(), store.corpus_cleaning()))


def corpus_ranking_file(spark: SparkSession, base: str) -> DataFrame:
    """Corpus ranking written as one text file and read back: line_no, value."""
    store = _store(spark, base)
    path = scratch_path(spark, "corpus_ranking")
    write_ranking(reports.corpus_top_words(store.lines(), store.corpus_cleaning(), K), path)
    return read_ranking(spark, path)


def per_label_ranking_files(spark: SparkSession, base: str) -> DataFrame:
    """Per-file ranking written as one text file per label and read back:
    label, line_no, value."""
    store = _store(spark, base)
    path = scratch_path(spark, "label_rankings")
    write_ranking(reports.file_top_words(store.lines(), store.file_cleaning(), K), path, by="label")
    return read_ranking(spark, path, by="label")


def count_table_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Per-document counts saved as a named table and read back."""
    store = _store(spark, base)
    counts = reports.file_counts(store.lines(), store.file_cleaning())
    location = scratch_path(spark, "file_word_counts")
    name = "file_word_counts_" + location.rsplit("-", 1)[-1]
    return save_count_table(counts, name, location)


def collection_top_words(spark: SparkSession, base: str) -> DataFrame:
    """Top 20 kept words of each collection (files without one left out)."""
    store = _store(spark, base)
    toks = store.tokens(store.corpus_cleaning())
    toks = with_file_attributes(toks, store, "collection").where(F.col("collection").isNotNull())
    return top_k(count_words(toks, by="collection"), 20, by="collection")


# Stop list of each declared language; other codes use none.
LANGUAGE_STOP_LISTS = {"en": "english", "de": "german", "fr": "french", "la": "latin"}


def language_top_words(spark: SparkSession, base: str) -> DataFrame:
    """Top 20 words per declared language, each cleaned with its own stop
    list (one anti join on (lang, word) against all the lists at once)."""
    store = _store(spark, base)
    rules = store.cleaning(stop=None)
    toks = store.tokens(rules)
    langs = store.file_attributes("lang").select("file_id", normalised_lang().alias("lang"))
    toks = toks.join(broadcast_if_small(langs), "file_id")
    stops = None
    for lang, list_name in LANGUAGE_STOP_LISTS.items():
        part = store.stop_words(list_name).select(F.lit(lang).alias("lang"), "word")
        stops = part if stops is None else stops.unionByName(part)
    toks = toks.join(broadcast_if_small(stops), ["lang", "word"], "left_anti")
    return top_k(count_words(toks, by="lang"), 20, by="lang")


def refresh_changed_reports(spark: SparkSession, base: str) -> DataFrame:
    """Publish the per-file reports as they were before the newest committed
    batch, then bring them up to date: label, change, n_entered, n_left.

    Only labels of files with rows in that batch can differ, so only these
    files' lines are counted again."""
    store = _store(spark, base)
    batches = store.table("load_batches")
    newest = committed_batches(batches).join(batches, "batch_id").orderBy(F.desc("started_at"), F.desc("batch_id")).limit(1)
    newest = staged(newest.select("batch_id"), "newest-batch")
    before = CorpusStore(spark, base, {"load_batches": batches.join(F.broadcast(newest), "batch_id", "left_anti")})
    published = PublishedReports(
        reports.file_top_words(before.lines(), before.file_cleaning(), K), scratch_path(spark, "published-reports"))

    touched = store.table("text_lines").join(F.broadcast(newest), "batch_id", "left_semi").select("file_id").distinct()
    visible = store.files.where("not hidden").select("file_id", "label")
    labels = staged(visible.join(touched, "file_id", "left_semi").select("label").distinct(), "touched-labels")
    files = visible.join(small_side(labels), "label", "left_semi").select("file_id")
    lines = store.lines().join(broadcast_if_small(files), "file_id", "left_semi")
    return published.refresh(reports.file_top_words(lines, store.file_cleaning(), K), labels)
