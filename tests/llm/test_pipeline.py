"""All stages from raw documents to token ids."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture
def folder(spark, tmp_path):
    """Documents with extra columns whose names the stages use themselves."""
    source = os.path.join(os.environ["TEST_DATA_DIR"], "odd", "documents.parquet")
    if not os.path.exists(source):
        pytest.skip("no odd tables next to the scale factors")
    docs = spark.read.parquet(source).withColumns({"copies": F.lit("x"), "row_key": F.lit(None).cast("int"), "n_lines": F.lit(3)})
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def test_two_runs_agree(spark, folder):
    first, second = (sorted(map(tuple, corpus_pipeline.run(spark, folder).collect())) for _ in range(2))
    assert first == second and len(first) > 50


def test_stages_keep_the_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns


def test_empty_table(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0


def test_texts_are_encoded_in_small_batches(spark, monkeypatch):
    def batch_sizes(docs, ranks):
        return docs.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"n": [b.num_rows]}) for b in batches), "n long")

    monkeypatch.setattr(corpus_pipeline.bpe, "encode_documents", batch_sizes)
    docs = spark.range(5000).selectExpr("id as doc_id", "'made-up text' as text").coalesce(1)
    sizes = [row.n for row in corpus_pipeline.encode_texts(spark, docs, "").collect()]
    assert sum(sizes) == 5000 and max(sizes) <= 1000


@pytest.mark.parametrize("module, operator, stage", [
    ("quality", "good_documents", "keep_good_documents"), ("line_dedup", "without_shared_lines", "remove_shared_lines")])
def test_texts_are_filtered_in_small_batches(spark, monkeypatch, module, operator, stage):
    def batch_sizes(docs):
        size = F.pandas_udf(lambda texts: texts.map(lambda _: str(len(texts))), "string")
        return docs.withColumns({"text": size("text"), "n_dropped": F.lit(0)})

    monkeypatch.setattr(getattr(corpus_pipeline, module), operator, batch_sizes)
    docs = spark.range(5000).selectExpr("id as doc_id", "'made-up text' as text", "12L as n_chars").coalesce(1)
    sizes = [int(row.text) for row in getattr(corpus_pipeline, stage)(spark, docs, "").collect()]
    assert len(sizes) == 5000 and max(sizes) <= 1000
