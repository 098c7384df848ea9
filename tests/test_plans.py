"""Physical plan shape of the reports, and results that must not depend
on how the input is partitioned."""

from __future__ import annotations

import re

import pytest

from tables import store_dir
from lexicount.operators.counts import merge_counts
from lexicount.plans import reports
from lexicount.plans.corpus import CorpusStore
from lexicount.sources import lines

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def corpus(spark):
    return CorpusStore(spark, store_dir("sf0.001"))


def text_scan_columns(plan: str) -> set[str]:
    scans = [s for s in re.findall(r"FileScan parquet \[([^\]]*)\]", plan) if "line_no" in s and "line#" in s]
    assert len(scans) == 1
    columns = {c.split("#")[0] for c in scans[0].split(",")}
    return {c for c in columns if c not in ("file_path", "_tmp_metadata_row_index")}


def test_corpus_report_plan(corpus):
    plan = plan_of(reports.corpus_top_words(corpus.lines(), corpus.corpus_cleaning()))
    assert "TakeOrderedAndProject(limit=100" in plan
    assert "partial_count(1)" in plan
    assert plan.count("BroadcastHashJoin") == 4
    assert "row_number() windowspecdefinition(file_id" not in plan  # no text is sorted to choose copies
    assert "LeftAnti" in plan
    assert not any(n in plan for n in PYTHON_NODES)
    assert text_scan_columns(plan) == {"file_id", "line_no", "line", "batch_id"}


def test_large_tables_keep_their_text_in_place(corpus, monkeypatch):
    monkeypatch.setattr(lines, "SPLIT_BYTES", 0)
    plan = plan_of(corpus.lines())
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan


def test_file_report_plan_cuts_each_label_before_the_shuffle(corpus):
    plan = plan_of(reports.file_top_words(corpus.lines(), corpus.file_cleaning()))
    assert re.search(r"WindowGroupLimit \[label.*100, Partial", plan)
    assert re.search(r"WindowGroupLimit \[label.*100, Final", plan)
    assert not any(n in plan for n in PYTHON_NODES)


def test_corpus_from_file_counts_needs_no_second_scan(corpus):
    per_doc = reports.file_counts(corpus.lines(), corpus.file_cleaning())
    plan = plan_of(merge_counts(per_doc))
    assert len(re.findall(r"FileScan parquet \[[^\]]*line#", plan)) == 1


@pytest.mark.parametrize("parts", [1, 7])
def test_reports_do_not_depend_on_partitioning(spark, corpus, parts):
    stored = corpus.lines()
    base_corpus = sorted(reports.corpus_top_words(stored, corpus.corpus_cleaning()).collect())
    base_files = sorted(reports.file_top_words(stored, corpus.file_cleaning()).collect())
    moved = stored.repartition(parts)
    assert sorted(reports.corpus_top_words(moved, corpus.corpus_cleaning()).collect()) == base_corpus
    assert sorted(reports.file_top_words(moved, corpus.file_cleaning()).collect()) == base_files


def test_kept_total_equals_sum_of_counts(corpus):
    stored = corpus.lines()
    counts = reports.corpus_counts(stored, corpus.corpus_cleaning())
    report = reports.CorpusReport(counts)
    tokens = reports.clean_tokens(stored, corpus.corpus_cleaning()).count()
    assert report.kept_total.first().input_words == tokens
