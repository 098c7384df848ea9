"""The two frequency reports and the job that writes both.

Corpus report: the k most frequent kept words of the whole corpus.
Per-file report: the k most frequent words of each document label; files
sharing a label are counted apart and ranked together (file_name is the last
tie-break, so one word can appear twice under a label).
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicount.functions.text import file_label
from lexicount.operators.counts import count_total, count_words, merge_counts
from lexicount.operators.ranking import top_k
from lexicount.operators.tokens import Cleaning, clean_tokens, keep_word
from lexicount.runtime import path_exists, rename_path
from lexicount.sources.sinks import parse_ranking, read_ranking, write_ranking


def corpus_counts(lines: DataFrame, cleaning: Cleaning, col: str = "line") -> DataFrame:
    """word, cnt over all kept tokens of `lines`."""
    return count_words(clean_tokens(lines, cleaning, col))


def file_counts(lines: DataFrame, cleaning: Cleaning, doc: str = "file_name", col: str = "line") -> DataFrame:
    """file_name, word, cnt: per-document counts (equal names merge)."""
    return count_words(clean_tokens(lines.select(doc, col), cleaning, col), by=doc)


def corpus_top_words(lines: DataFrame, cleaning: Cleaning, k: int = 100) -> DataFrame:
    """rank, word, cnt: the k most frequent kept words of the corpus."""
    return top_k(corpus_counts(lines, cleaning), k)


def rank_by_label(counts: DataFrame, k: int = 100, doc: str = "file_name") -> DataFrame:
    """label, rank, word, cnt from per-document counts."""
    labelled = counts.withColumn("label", file_label(doc))
    return top_k(labelled, k, by="label", tie=[doc]).select("label", "rank", "word", "cnt")


def file_top_words(lines: DataFrame, cleaning: Cleaning, k: int = 100, doc: str = "file_name") -> DataFrame:
    """label, rank, word, cnt: the k most frequent words of each label."""
    return rank_by_label(file_counts(lines, cleaning, doc), k, doc)


@dataclass
class CorpusReport:
    """The corpus ranking and the kept-token total, from one count table."""

    counts: DataFrame
    k: int = 100

    @property
    def ranking(self) -> DataFrame:
        return top_k(self.counts, self.k)

    @property
    def kept_total(self) -> DataFrame:
        return count_total(self.counts)


def corpus_report(lines: DataFrame, cleaning: Cleaning, k: int = 100) -> CorpusReport:
    """Count once (checkpointed to the shared folder), then rank and total."""
    return CorpusReport(corpus_counts(lines, cleaning).checkpoint(eager=True), k)


def write_corpus_report(report: CorpusReport, path: str) -> DataFrame:
    """Write the corpus ranking as one text file and return it as read back
    (rank, word, cnt). The kept-token total goes to <path>-total, also as text."""
    write_ranking(report.ranking, path)
    report.kept_total.select(F.col("input_words").cast("string")).coalesce(1).write.text(f"{path}-total")
    return parse_ranking(read_ranking(report.counts.sparkSession, path)).select("rank", "word", "cnt")


def write_file_report(ranking: DataFrame, path: str) -> DataFrame:
    """Write one text file per label and return the ranking that was
    written (label, rank, word, cnt).

    The ranking (at most k rows per label) is checkpointed once, so the
    write and the returned rows come from the same computed table and the
    corpus is not counted twice; the many small per-label files are not
    read back."""
    ranked = ranking.checkpoint(eager=True)
    write_ranking(ranked, path, by="label")
    return ranked.select("label", "rank", "word", "cnt")


def frequency_report(
    lines: DataFrame,
    out: str,
    cleaning: Cleaning,
    corpus_min_len: int = 3,
    corpus_drop_ints: bool = True,
    k: int = 100,
    doc: str = "file_name",
) -> DataFrame:
    """Both reports from one read of the corpus, written under `out`.

    `cleaning` holds the shared lists (patterns and stop words) and the
    per-file length/integer rules; the corpus report adds its own. The
    per-document count table is computed once and checkpointed; the corpus
    count is its roll-up after the word-only filters, which gives the same
    rows as counting the corpus directly.

    Writes <out>/corpus (one ranked file) and <out>/by_file (one file per
    label). Both are written into a hidden staging folder next to `out` and
    moved into place in one rename, so a stopped run leaves no partial
    output at `out` and a rerun starts clean. Both rankings are
    checkpointed before they are written, and the rows returned (report,
    label, rank, word, cnt) are the ones written.
    """
    spark = lines.sparkSession
    if path_exists(spark, out):
        raise FileExistsError(f"output folder already exists: {out}")
    per_doc = file_counts(lines, cleaning, doc).checkpoint(eager=True)
    by_file = rank_by_label(per_doc, k, doc).checkpoint(eager=True)
    corpus_rules = cleaning.but(min_len=corpus_min_len, drop_ints=corpus_drop_ints)
    corpus = top_k(merge_counts(per_doc.where(keep_word(corpus_rules))), k).checkpoint(eager=True)

    parent, _, name = out.rstrip("/").rpartition("/")
    staging = f"{parent}/.{name}.staging-{uuid.uuid4().hex[:12]}"
    write_ranking(corpus, f"{staging}/corpus")
    write_ranking(by_file, f"{staging}/by_file", by="label")
    rename_path(spark, staging, out)

    return corpus.select(
        F.lit("corpus").alias("report"), F.lit(None).cast("string").alias("label"), "rank", "word", "cnt"
    ).unionByName(by_file.select(F.lit("by_file").alias("report"), "label", "rank", "word", "cnt"))
