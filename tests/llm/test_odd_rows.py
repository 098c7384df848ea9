"""Nulls, empty and very long texts, ties, repeated rows, empty tables and
columns whose names clash, for every operator. All texts are made up."""

from __future__ import annotations

import os

import numpy as np
import pytest

from lexicount.llm import bpe, line_dedup, mixing, near_dups, packing, pii, quality, sharding, toxicity, vectors

SCHEMA = "doc_id long, text string, lang string, source string, n_lines int, copies int, kept string, shard int"
LINE = "this very line stands in many documents"
LONG = "ab" * 100_000 + " " + "word " * 30_000
ROWS = [(d, t, lang, source, 1, 2, "x", 3) for d, t, lang, source in [
    (1, None, "en", "a"), (2, "", None, None), (None, LINE, "en", None), (4, LINE, None, "a"), (4, LINE, None, "a"),
    (5, f" {LINE.upper()}\t\nown", "en", "b"), (6, LONG, "en", "b"), (7, "mail jo@x.org or 10.0.0.256", "en", "b")]]


@pytest.fixture(scope="module", params=["odd", "empty"])
def docs(spark, request):
    return spark.createDataFrame(ROWS if request.param == "odd" else [], SCHEMA)


def test_one_row_for_each_row(docs):
    n = docs.count()
    ranks = bpe.read_ranks(os.environ["TOKENIZER_DIR"])
    assert pii.personal_data(docs, pii.learn_selector(docs)).count() == n
    assert mixing.mixed_copies(docs).count() == n
    assert quality.quality_verdicts(docs).count() == n
    assert quality.good_documents(docs).columns == docs.columns
    assert near_dups.near_duplicate_groups(docs).count() == n
    assert bpe.encode_documents(docs, ranks).count() == n
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as toxic")
    assert toxicity.toxicity_scores(docs, toxicity.learn_lexicon(docs, labels)).where("score between 0 and 1").count() == n
    packed = packing.packed_sequences(docs, ranks, 128).collect()
    assert sum(part == 0 for r in packed for part in r["parts"]) == n


def test_shared_lines_stay_in_the_largest_id(docs):
    rows = line_dedup.without_shared_lines(docs).select("doc_id", "text", "n_lines", "n_dropped").collect()
    left = sorted((r["doc_id"] or 0, r["text"][:50], r["n_dropped"]) for r in rows if r["doc_id"] in (None, 4, 5))
    assert left in ([], [(0, "", 1), (4, "", 1), (4, "", 1), (5, f" {LINE.upper()}\t\nown", 0)])


@pytest.mark.parametrize("room", [1, 100_000])
def test_added_and_deleted_documents(spark, tmp_path, monkeypatch, room):
    """An index that documents came to and went from drops the same lines as a
    new one. With room for one line per shard, filters overflow on the way."""
    monkeypatch.setattr(line_dedup, "SHARD_LINES", room)
    monkeypatch.setattr(line_dedup, "TASK_REFERENCES", 7)

    def table(name, ids):
        own = "this made-up line is only in document"
        rows = [(i, "\n".join([f"{own} {i}", *(f"this is the made-up line number {k}" for k in range(40) if i % (k + 2) == 0)])) for i in ids]
        spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/{name}")
        return spark.read.parquet(f"{tmp_path}/{name}")

    old, new, left = table("old", range(60)), table("new", range(60, 140)), table("left", range(30))
    grown = line_dedup.LineIndex.of(old).with_documents(new)
    shrunk = grown.without_documents(spark.range(30, 140).withColumnRenamed("id", "doc_id"))

    def lost(index):
        keyed = index.dropped_lines().join(index.references.select("row_key", "doc_id").distinct(), "row_key")
        return {(r["doc_id"], bytes(k)) for r in keyed.collect() for k in r["keys"]}

    assert lost(shrunk) == lost(line_dedup.LineIndex.of(left))
    assert lost(grown) == lost(line_dedup.LineIndex.of(table("all", range(140)))) != lost(shrunk)
    assert grown.likely_shared().count() < grown.references.count()
    kept = {r["doc_id"]: r["text"] for r in line_dedup.without_shared_lines(old, grown).collect()}
    assert kept[0] == "this made-up line is only in document 0" and len(kept) == 60


def test_cuckoo_filter_forgets():
    values = np.random.default_rng(5).integers(0, 2**63, 5000).astype(np.uint64)
    made = line_dedup.CuckooFilter.of(values[:3000])
    assert made.contains(values[:3000]).all() and made.contains(values[3000:]).sum() < 10
    for value in values[:1500].tolist():
        made.remove(value)
    assert made.contains(values[1500:3000]).all() and made.contains(values[:1500]).sum() < 10


def test_shards_of_small_tables(spark, tmp_path):
    for n in (0, 1, 7, 50):
        spark.range(n).selectExpr("id", "1 as slot").write.parquet(f"{tmp_path}/{n}")
        rows = sharding.shuffled_shards(spark, f"{tmp_path}/{n}", 3).collect()
        assert sorted(r["slot"] * 3 + r["shard"] for r in rows) == list(range(n))


def test_vectors_with_gaps_take_no_part(spark):
    rows = [(0, [1.0, 0.5]), (1, [1.0, None]), (2, None), (3, [float("nan"), 1.0]), (5, [0.5, 0.5]), (4, [0.5, 0.5]), (None, [1.0, 1.0])]
    found = vectors.top_products(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert [tuple(r)[:3] for r in found] == [(0, 1, 4), (0, 2, 5)]
    assert vectors.top_products(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
