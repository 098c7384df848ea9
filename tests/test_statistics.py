"""Hand-computed statistics, rank changes and rows left out of the corpus.

All rows are made up for the tests.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import pytest

from lexicount.operators import stats
from lexicount.sources import lines, sinks


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_words_rise_fall_and_vanish_between_reports(spark):
    old = spark.createDataFrame([(7, 1, "falls", 9), (7, 2, "rises", 8), (7, 3, "gone", 7)], "report_id long, rank long, word string, cnt long")
    new = spark.createDataFrame([(1, "rises", 20), (2, "new", 12), (3, "falls", 10)], "rank long, word string, cnt long")
    assert rows_of(stats.rank_changes(old, new)) == [
        (7, "falls", 1, 9, 3, 10, -2), (7, "gone", 3, 7, None, None, None), (7, "rises", 2, 8, 1, 20, 1)]


def test_tf_idf_by_hand(spark):
    counts = spark.createDataFrame([("a", "both", 5), ("a", "own", 2), ("b", "both", 1)], "file_name string, word string, cnt long")
    found = {(r["file_name"], r["rank"]): (r["word"], r["tf"], r["df"], r["score"]) for r in stats.tf_idf(counts).collect()}
    assert found == {("a", 1): ("own", 2, 1, pytest.approx(2 * math.log(2))), ("a", 2): ("both", 5, 2, 0.0), ("b", 1): ("both", 1, 2, 0.0)}


def test_new_words_count_on_their_first_day(spark):
    daily = spark.createDataFrame([(1, "a", 2), (1, "b", 1), (2, "a", 4), (3, "c", 1), (3, "b", 1)], "day int, word string, cnt long")
    assert rows_of(stats.vocabulary_growth(daily)) == [(1, 3, 2, 2), (2, 4, 0, 2), (3, 2, 1, 3)]


def test_saved_counts_are_not_replaced_unasked(spark, tmp_out):
    counts = spark.createDataFrame([("a", 1)], "word string, cnt long")
    counts.write.parquet(f"{tmp_out}/counts")
    with pytest.raises(FileExistsError):
        sinks.save_count_table(counts, "unused_count_table", f"{tmp_out}/counts")
    assert rows_of(sinks.read_counts(spark, f"{tmp_out}/counts")) == [("a", 1)]
