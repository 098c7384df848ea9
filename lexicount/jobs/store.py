"""Jobs on the store itself: loading the corpus, scanning, the file catalog,
list files, old reports, load batches and saved count tables.

Each job takes (spark, base) with base the folder of the store's tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.functions.text import lowercase, scrub
from lexicount.operators import batches
from lexicount.operators.counts import merge_counts
from lexicount.operators.tokens import tokenize
from lexicount.plans import reports
from lexicount.plans.corpus import CorpusStore
from lexicount.runtime import checkpoint_root, path_exists, rename_path, scratch_path
from lexicount.sources import files as catalog
from lexicount.sources import legacy, lines, lists
from lexicount.sources.tables import load_table

# Input paths of the two-path scan: one folder and the whole store.
DRAMA_PATH = "/corpora/drama/"
ALL_PATH = "/corpora/"


def _store(spark: SparkSession, base: str) -> CorpusStore:
    checkpoint_root(spark)
    return CorpusStore(spark, base)


def publish(spark: SparkSession, out: str, write) -> None:
    """Run write(staging) into a hidden sibling folder, then move it to `out`
    in one rename. A stopped run never leaves a partial `out`, and a rerun
    writes a fresh staging folder."""
    if path_exists(spark, out):
        raise FileExistsError(f"output path already exists: {out}")
    parent, _, name = out.rstrip("/").rpartition("/")
    staging = f"{parent}/.{name}.staging-{uuid.uuid4().hex[:12]}"
    write(staging)
    rename_path(spark, staging, out)


def write_by_file(df: DataFrame, path: str) -> None:
    """Parquet partitioned by file_id. The rebalance hint lets adaptive
    execution split a hot file's rows over several tasks and merge small
    ones, so one huge file does not become one huge task."""
    df.hint("rebalance", "file_id").write.mode("errorifexists").partitionBy("file_id").parquet(path)


def ingest_corpus_lines(spark: SparkSession, base: str) -> DataFrame:
    """Load the corpus: write the line table (partitioned by file) and the
    quarantine of excluded rows, then return the line table as read back:
    file_id, file_name, line_no, piece, line."""
    store = _store(spark, base)
    out = scratch_path(spark, "corpus_lines")

    def write(staging: str) -> None:
        write_by_file(store.lines(), f"{staging}/lines")
        q = lines.ingest_quarantine(
            store.table("text_lines"), store.table("text_files"), store.table("load_batches"), store.superseded)
        q.write.mode("errorifexists").parquet(f"{staging}/quarantine")

    publish(spark, out, write)
    back = spark.read.parquet(f"{out}/lines")
    return back.select(
        F.col("file_id").cast("bigint"), "file_name", "line_no", "piece", "line"
    )


def line_scan(spark: SparkSession, base: str) -> DataFrame:
    """Raw scan of every stored row of visible files: file_name, line."""
    s = _store(spark, base)
    return lines.scanned_lines(s.table("text_lines"), s.table("text_files")).select("file_name", "line")


def multi_path_scan(spark: SparkSession, base: str) -> DataFrame:
    """Lines of two overlapping input paths as one input: file_name, n_lines."""
    s = _store(spark, base)
    scanned = lines.scanned_lines(s.table("text_lines"), s.table("text_files"))
    return lines.lines_per_file(lines.union_of_paths(scanned, [DRAMA_PATH, ALL_PATH]))


def file_names_and_labels(spark: SparkSession, base: str) -> DataFrame:
    return catalog.file_names_and_labels(load_table(spark, base, "text_files"))


def label_collisions(spark: SparkSession, base: str) -> DataFrame:
    return catalog.label_collisions(load_table(spark, base, "text_files"))


def load_stop_words(spark: SparkSession, base: str) -> DataFrame:
    """The set stop list 'english' removes: word, first_line."""
    return lists.stop_words(load_table(spark, base, "stop_lists"), "english")


def load_scrub_patterns(spark: SparkSession, base: str) -> DataFrame:
    """Every pattern set, cleaned and validated."""
    return lists.pattern_table(load_table(spark, base, "scrub_patterns"))


def parse_legacy_reports(spark: SparkSession, base: str) -> DataFrame:
    """Parsed lines of the old reports; the unparsed ones go to a quarantine."""
    checkpoint_root(spark)
    parsed, quarantine = legacy.parse_reports(load_table(spark, base, "legacy_reports"))
    quarantine.write.mode("errorifexists").parquet(scratch_path(spark, "legacy_quarantine"))
    return parsed


def validate_legacy_reports(spark: SparkSession, base: str) -> DataFrame:
    return legacy.validate_reports(load_table(spark, base, "legacy_reports"))


def pending_batches(spark: SparkSession, base: str) -> DataFrame:
    return batches.pending_batches(load_table(spark, base, "load_batches"), load_table(spark, base, "text_lines"))


def duplicate_line_deliveries(spark: SparkSession, base: str) -> DataFrame:
    return batches.duplicate_deliveries(load_table(spark, base, "text_lines"), load_table(spark, base, "load_batches"))


def arrival_lag_report(spark: SparkSession, base: str) -> DataFrame:
    return batches.arrival_lag(load_table(spark, base, "text_lines"))


def regex_scrub(spark: SparkSession, base: str) -> DataFrame:
    """Corpus lines lowercased and scrubbed with set 'possessive'."""
    store = _store(spark, base)
    pats = store.patterns("possessive")
    return store.lines().select("file_id", "line_no", "piece", scrub(lowercase("line"), pats).alias("line"))


def whitespace_tokenize(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of the unchanged corpus lines: file_id, line_no, piece, pos, token."""
    store = _store(spark, base)
    toks = tokenize(store.lines().select("file_id", "line_no", "piece", "line"), "line", "token", with_pos=True)
    return toks.select("file_id", "line_no", "piece", "pos", "token")


def token_table(spark: SparkSession, base: str) -> DataFrame:
    """The kept token stream written as a table partitioned by file, read back:
    file_id, line_no, piece, pos, word."""
    store = _store(spark, base)
    toks = store.tokens(store.corpus_cleaning(), with_pos=True).select("file_id", "line_no", "piece", "pos", "word")
    out = scratch_path(spark, "token_table")
    publish(spark, out, lambda staging: write_by_file(toks, staging))
    back = spark.read.parquet(out)
    return back.select(F.col("file_id").cast("bigint"), "line_no", "piece", "pos", "word")


def merge_partial_counts(spark: SparkSession, base: str) -> DataFrame:
    """All saved partial counts summed per (file_label, word)."""
    return merge_counts(load_table(spark, base, "archived_counts"), by="file_label")


def upsert_archived_counts(spark: SparkSession, base: str) -> DataFrame:
    """Fresh per-label counts replace their labels in the archive; other
    labels keep their latest archived state. Written as a new snapshot, which
    the next upsert can read."""
    from lexicount.operators.archive import as_next_snapshot, upsert_counts

    store = _store(spark, base)
    fresh = reports.file_counts(store.lines(), store.file_cleaning())
    archived = store.table("archived_counts")
    result = as_next_snapshot(archived, upsert_counts(archived, fresh))
    out = scratch_path(spark, "archive_snapshot")
    publish(spark, out, lambda staging: result.write.mode("errorifexists").parquet(staging))
    return spark.read.parquet(out).select("file_label", "word", "cnt", "source")


def incremental_word_counts(spark: SparkSession, base: str) -> DataFrame:
    """Corpus counts kept up to date batch by batch in a state folder. The
    job is run twice, the first run stopping after a few batches, to show that resuming
    from the state neither loses nor repeats a batch."""
    from lexicount.operators.incremental import update_counts

    store = _store(spark, base)
    state = scratch_path(spark, "incremental_counts")
    args = (store.table("text_lines"), store.table("text_files"), store.table("load_batches"),
            store.corpus_cleaning())
    update_counts(spark, state, *args, batches_per_step=1, max_steps=3)
    return update_counts(spark, state, *args)


def incomplete_files(spark: SparkSession, base: str) -> DataFrame:
    """Files whose counts are provisional, with the batches to load again."""
    s = _store(spark, base)
    return batches.incomplete_files(s.table("text_files"), s.table("text_lines"), s.table("load_batches"))
