"""Copies of one line, files that share a name, and snapshots built on
snapshots."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from lexicount.jobs import models
from lexicount.operators.archive import as_next_snapshot, upsert_counts
from lexicount.operators.tokens import Cleaning
from lexicount.plans.corpus import CorpusStore

AT = datetime.datetime(2024, 5, 1, tzinfo=datetime.timezone.utc)
LINES = "file_id long, line_no long, line string, batch_id long, written_at timestamp, arrived_at timestamp"


def _store(spark, folder: str, lines: list[tuple]) -> CorpusStore:
    """A small made-up store: lines are (file_id, line_no, line, batch_id,
    hours until arrival)."""
    rows = [(f, n, text, b, AT, AT + datetime.timedelta(hours=h)) for f, n, text, b, h in lines]
    spark.createDataFrame(rows, LINES).write.parquet(f"{folder}/text_lines.parquet")
    template = spark.read.parquet(f"{_tables()}/text_files.parquet")
    files = template.limit(1).drop("file_id", "uri").join(
        spark.createDataFrame([(1, "file:///a/x.txt"), (2, "file:///b/x.txt"), (3, "file:///a/_x")], "file_id long, uri string"))
    files.select(template.columns).write.parquet(f"{folder}/text_files.parquet")
    batches = spark.createDataFrame([(1, "committed"), (2, "Committed"), (3, "failed")], "batch_id long, status string")
    batches.write.parquet(f"{folder}/load_batches.parquet")
    return CorpusStore(spark, folder)


def _tables() -> str:
    from tables import store_dir

    return store_dir("sf0.001")


def test_the_latest_committed_copy_of_a_line_stays(spark, tmp_out):
    store = _store(spark, tmp_out, [
        (1, 1, "old", 1, 1), (1, 1, "new", 1, 2), (1, 1, "failed", 3, 9),
        (1, 2, "low", 1, 1), (1, 2, "high", 2, 1),
        (2, 1, "same", 1, 1), (2, 1, "same", 1, 1), (2, 1, "same", 1, 1),
        (2, 2, "alone", 1, 1), (3, 1, "hidden", 1, 1),
    ])
    kept = [tuple(r) for r in store.lines().select("file_id", "line_no", "line").collect()]
    assert sorted(kept) == [(1, 1, "new"), (1, 2, "high"), (2, 1, "same"), (2, 2, "alone")]


def test_files_of_one_name_are_counted_apart(spark, tmp_out):
    store = _store(spark, tmp_out, [(1, 1, "red red", 1, 1), (2, 1, "blue", 1, 1), (2, 2, "red", 1, 1)])
    counts, files = models._file_features(store, Cleaning())
    assert {tuple(r) for r in counts.collect()} == {(1, "red", 2), (2, "blue", 1), (2, "red", 1)}
    assert {r["file_id"] for r in files.collect()} == {1, 2}


def test_a_file_without_words_has_no_features(spark, tmp_out):
    store = _store(spark, tmp_out, [(1, 1, "red", 1, 1), (2, 1, "  ", 1, 1)])
    _, files = models._file_features(store, Cleaning())
    assert [r["file_id"] for r in files.collect()] == [1]


def test_an_upserted_snapshot_is_the_newest_of_the_archive(spark):
    archived = spark.createDataFrame(
        [(4, "x", "red", 7, AT), (4, "y", "blue", 1, AT)],
        "snapshot_id long, file_label string, word string, cnt long, saved_at timestamp")
    fresh = spark.createDataFrame([("x.txt", "green", 2)], "file_name string, word string, cnt long")
    snapshot = as_next_snapshot(archived, upsert_counts(archived, fresh))
    assert {tuple(r) for r in snapshot.select("snapshot_id", "file_label", "word", "cnt").collect()} == {
        (5, "x", "green", 2), (5, "y", "blue", 1)}
    both = archived.unionByName(snapshot.select(archived.columns))
    again = upsert_counts(both, fresh.where(F.lit(False)))
    assert {tuple(r) for r in again.collect()} == {("x", "green", 2, "archive"), ("y", "blue", 1, "archive")}
