"""Which rows of near copies stay when ids repeat or are missing. All texts
are made up."""

from __future__ import annotations

import pytest

import corpus_pipeline


def text(name: str, end: str = "") -> str:
    return " ".join(f"{name}{i}" for i in range(60)) + end


@pytest.mark.parametrize("from_files", [False, True])
def test_one_row_of_each_group_stays(spark, tmp_path, from_files):
    rows = [
        (3, text("x")), (5, text("x", " more")), (5, text("y")), (7, text("z")), (7, text("z")), (None, text("z", " more")),
        (None, text("n")), (None, text("n", " more")), (None, text("n")), (8, ""), (9, None), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    if from_files:
        docs.write.parquet(f"{tmp_path}/docs")
        docs = spark.read.parquet(f"{tmp_path}/docs")
    left = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert left.columns == docs.columns
    found = [(r["doc_id"], (r["text"] or "")[:1]) for r in left.collect()]
    assert sorted(found, key=str) == sorted([(3, "x"), (5, "y"), (7, "z"), (None, "n"), (8, ""), (9, ""), (9, "")], key=str)
