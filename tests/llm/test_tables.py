"""Every operator over whole given tables, against plain computations."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken

from lexicount.llm import bpe, jobs
from plain import level_targets, near_groups, personal_spans, quality_counts, without_shared


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no folder {request.param}")
    return path


@pytest.fixture(scope="module")
def docs(spark, folder):
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source").collect()
    return {r["doc_id"]: r for r in rows}


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_personal_data(spark, folder, docs):
    found = by_id(jobs.find_personal_data(spark, folder))
    assert found.keys() == docs.keys()
    kinds = ("email", "ip", "card", "phone")
    for doc_id, row in found.items():
        spans = personal_spans(docs[doc_id]["text"] or "")
        base = [f"{kinds[k]}:{a}:{b}" for a, k, b in spans]
        assert row["base_sha256"] == sha(",".join(base).encode())
        assert [row[f"n_{k}"] for k in kinds] == [sum(s[1] == i for s in spans) for i in range(4)]
        assert set(base) <= set(row["spans"].split(","))


def test_shards(spark, folder, docs):
    rows = jobs.shard_documents(spark, folder).collect()
    assert Counter(r["doc_id"] for r in rows) == Counter(list(docs))
    slots = defaultdict(list)
    for r in rows:
        data = (docs[r["doc_id"]]["text"] or "").encode()
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(data) + 16, zlib.crc32(data), "rows", None)
        slots[r["shard"]].append(r["slot"])
    assert set(slots) == set(range(40))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_packed_sequences_hold_every_token(spark, folder, docs):
    ranks = bpe.rank_table(bpe.read_ranks(os.environ["TOKENIZER_DIR"]))
    coder = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    parts, filled, n = defaultdict(dict), 0, 0
    for r in jobs.pack_documents(spark, folder).collect():
        ids, positions = np.frombuffer(r["token_ids"], "<u4"), np.frombuffer(r["position_ids"], "<u4")
        assert len(ids) == len(positions) == 4096
        ends = r["segment_ends"]
        for a, b, doc_id, part in zip(ends, ends[1:], r["doc_ids"], r["parts"]):
            parts[doc_id][part] = ids[a:b].tolist()
            assert positions[a:b].tolist() == list(range(b - a))
        filled, n = filled + ends[-1], n + 1
    for doc_id, row in docs.items():
        ids = [t for k in range(len(parts[doc_id])) for t in parts[doc_id][k]]
        assert ids == [*coder.encode_ordinary(row["text"] or ""), len(ranks)]
    assert filled > 0.97 * 4096 * (n - 1)


def test_source_mix(spark, folder, docs):
    rows = jobs.mix_sources(spark, folder).collect()
    assert Counter(r["doc_id"] for r in rows) == Counter(list(docs))
    assert rows and sorted(map(tuple, rows)) == sorted(map(tuple, jobs.mix_sources(spark, folder).collect()))
    sizes, taken, targets, largest = Counter(), Counter(), {}, Counter()
    for r in rows:
        source = docs[r["doc_id"]]["source"]
        assert r["size"] == quality_counts(docs[r["doc_id"]]["text"] or "")[0] and 0 <= r["taken"] <= 2 * r["size"]
        sizes[source] += r["size"]
        taken[source] += r["taken"]
        targets[source] = r["target"]
        largest[source] = max(largest[source], r["size"])
    order = sorted(targets, key=lambda s: (s is None, s or ""))
    expected = level_targets([sizes[s] for s in order], [(5, 2, 1)[i % 3] for i in range(len(order))])
    assert [targets[s] for s in order] == pytest.approx(expected)
    assert all(abs(taken[s] - targets[s]) <= 0.5 * largest[s] for s in order)


def test_quality_counts(spark, folder, docs):
    rows = by_id(jobs.judge_quality(spark, folder))
    assert rows.keys() == docs.keys()
    for doc_id, r in rows.items():
        counts = quality_counts(docs[doc_id]["text"] or "")
        assert tuple(r[1:6]) == counts
        assert r["base_failed"] == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert not (r["base_failed"] and r["kept"])


def test_nearest_vectors(spark, folder):
    vectors = {}
    for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect():
        if r["embedding"] is not None and all(x is not None and np.isfinite(x) for x in r["embedding"]):
            vectors[r["vec_id"]] = np.floor(1024 * np.array(r["embedding"], dtype=float)).astype(int)
    expected = set()
    for q, vector in vectors.items():
        if q % 100 == 0:
            best = sorted((-int(vector @ other), v) for v, other in vectors.items() if v != q)[:10]
            expected |= {(q, i + 1, v, -s) for i, (s, v) in enumerate(best)}
    assert {tuple(r) for r in jobs.nearest_vectors(spark, folder).collect()} == expected


def test_near_duplicates(spark, folder, docs):
    rows = by_id(jobs.group_near_duplicates(spark, folder))
    expected = dict(zip(docs, near_groups([(d, r["text"]) for d, r in docs.items()])))
    assert {d: (r["n_shingles"], r["component_id"]) for d, r in rows.items()} == expected
    assert all(r["kept"] == (d == r["component_id"]) for d, r in rows.items())


def test_shared_lines(spark, folder, docs):
    rows = by_id(jobs.drop_shared_lines(spark, folder))
    expected = without_shared([(d, r["text"]) for d, r in docs.items()])
    assert {d: tuple(r[1:]) for d, r in rows.items()} == {
        d: (n, dropped, sha(text.encode())) for d, (n, dropped, text) in zip(docs, expected)}


def test_byte_bpe(spark, folder, docs):
    ranks = bpe.rank_table(bpe.read_ranks(os.environ["TOKENIZER_DIR"]))
    coder = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = by_id(jobs.encode_documents(spark, folder))
    assert rows.keys() == docs.keys()
    for doc_id, r in rows.items():
        text = docs[doc_id]["text"] or ""
        ids = np.array(coder.encode_ordinary(text), dtype="<u4")
        assert tuple(r[1:]) == (len(ids), sha(ids.tobytes()), sha(text.encode()))


def test_toxicity_separates_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scores = by_id(jobs.score_toxicity(spark, folder))
    labels = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    held = [(r["score"], r["predicted"], labels[d]) for d, r in scores.items() if r["held_out"] and d in labels]
    assert all(0 <= s <= 1 and p == (s >= 0.7) for s, p, _ in held)
    toxic, clean = [s for s, _, y in held if y], [s for s, _, y in held if not y]
    above = sum((a > b) + 0.5 * (a == b) for a in toxic for b in clean) / (len(toxic) * len(clean))
    assert above > 0.9
    assert sum(p for _, p, y in held if not y) <= 0.02 * len(clean)
