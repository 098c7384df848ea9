"""Incremental counts: snapshots plus deltas, across a stop and a resume,
equal a direct count of the current corpus."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

from compare import assert_same_rows
from tables import duck, store_dir
from lexicount.jobs import reference_sql as sql
from lexicount.operators import incremental
from lexicount.operators.tokens import Cleaning
from lexicount.plans.corpus import CorpusStore
from lexicount.runtime import scratch_path


def test_snapshots_and_deltas_survive_a_resume(spark, monkeypatch):
    monkeypatch.setattr(incremental, "SNAPSHOT_EVERY", 3)
    base = store_dir("sf0.01")
    store = CorpusStore(spark, base)
    state = scratch_path(spark, "incremental_test")
    args = (store.table("text_lines"), store.table("text_files"), store.table("load_batches"),
            store.corpus_cleaning())
    incremental.update_counts(spark, state, *args, batches_per_step=1, max_steps=5)
    steps = incremental.IncrementalState(spark, state).committed_steps()
    assert [n for n, _ in steps] == [1, 2, 3, 4, 5]
    final = incremental.update_counts(spark, state, *args, batches_per_step=1)
    assert len(incremental.IncrementalState(spark, state).committed_steps()) > 6
    assert_same_rows(final.select("word", "cnt"), duck(base), sql.INCREMENTAL_WORD_COUNTS_SQL)


def test_many_waiting_batches_take_few_steps_and_each_keeps_its_counts(spark):
    start = datetime(2026, 1, 1)
    copies = {b: [(1, b % 7, f"w{b % 5} w{b}", (b * 11) % 30), (1, 100 + b, "always", b)] for b in range(1, 31)}
    rows = [(f, n, text, b, start, start + timedelta(minutes=m)) for b, lines in copies.items() for f, n, text, m in lines]
    lines = spark.createDataFrame(rows, "file_id long, line_no long, line string, batch_id long, written_at timestamp, arrived_at timestamp")
    files = spark.createDataFrame([(1, "file:///a/one.txt", "a", "en")], "file_id long, uri string, collection string, lang string")
    batches = spark.createDataFrame([(b, "committed") for b in copies], "batch_id long, status string")
    path = scratch_path(spark, "incremental_backlog")
    args = (lines, files, batches, Cleaning())
    incremental.update_counts(spark, path, *args, batches_per_step=1, max_steps=2)
    final = incremental.update_counts(spark, path, *args)
    state = incremental.IncrementalState(spark, path)
    assert len(state.committed_steps()) <= 2 + incremental.BACKLOG_STEPS
    for last, found in [(2, None), (9, None), (17, None), (30, final)]:
        current = {}
        for b in range(1, last + 1):
            for _, n, text, minute in copies[b]:
                current[n] = max(current.get(n, (-1, 0, "")), (minute, b, text))
        expected = Counter(word for _, _, text in current.values() for word in text.split())
        found = state.counts_after(last) if found is None else found
        assert {r.word: r.cnt for r in found.collect()} == expected
