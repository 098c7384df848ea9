"""Groups of similar documents, on small word counts made up for the tests."""

from __future__ import annotations

import itertools
import math
import random

from lexicount.operators import similarity


def similar(a: dict, b: dict) -> bool:
    """Whether the cosine is at least 4/5, in whole numbers."""
    dot = sum(n * b.get(w, 0) for w, n in a.items())
    return 25 * dot**2 >= 16 * math.prod(sum(n * n for n in v.values()) for v in (a, b))


def plain_groups(profiles: dict[str, dict]) -> dict[str, str]:
    """Each document's smallest connected document, from all pairs."""
    group = {d: d for d in profiles}
    close = [(a, b) for a, b in itertools.combinations(profiles, 2) if similar(profiles[a], profiles[b])]
    for _ in profiles:
        for a, b in close:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_groups_need_few_links(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_DOCS", 16)
    draw = random.Random(5)
    profiles = {f"copy{n:02}": {"same": 3, "words": 4} for n in range(30)}
    for n in range(40):  # chains of neighbours that share most of their words
        profiles[f"near{n:02}"] = {f"w{n // 10}-{k}": 1 + draw.randrange(2) for k in range(n % 10, n % 10 + 9)}
    profiles["alone"] = {"only": 1}
    rows = [(d, w, n) for d, words in profiles.items() for w, n in words.items()]
    vectors = spark.createDataFrame(rows, "file_name string, word string, cnt long")
    links = similarity.grouping_links(vectors, 0.8).collect()
    assert sum(r["doc"].startswith("copy") for r in links) == 29
    found = similarity.document_groups(similarity.doc_norms(vectors), spark.createDataFrame(links, "doc string, cand string"))
    expected = plain_groups(profiles)
    assert 3 < len(set(expected.values())) < 42
    assert {r["doc"]: r["group_id"] for r in found.collect()} == expected


def made_up_counts(spark, n_docs: int, seed: int) -> tuple[dict[str, dict], object]:
    draw = random.Random(seed)
    profiles = {f"doc{n:02}": {f"w{draw.randrange(40)}": draw.randrange(1, 9) for _ in range(12)} | {"the": 5} for n in range(n_docs)}
    rows = [(d, w, n) for d, words in profiles.items() for w, n in words.items()]
    return profiles, spark.createDataFrame(rows, "file_name string, word string, cnt long")


def test_counts_are_stored_once_however_many_blocks_there_are(spark):
    profiles, vectors = made_up_counts(spark, 60, 1)
    stored = similarity._blocks(vectors, "file_name", 12).selectExpr("length(counts) / 8 AS n", "docs").collect()
    assert len(stored) > 6
    assert sum(block["n"] for block in stored) == sum(map(len, profiles.values()))
    assert sorted(d for block in stored for d in block["docs"]) == sorted(profiles)


def test_nearest_document_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_DOCS", 8)
    for dense in (0, 10**9):  # all words looked up, and all in dense columns
        monkeypatch.setattr(similarity, "DENSE_PAIRS", dense)
        profiles, vectors = made_up_counts(spark, 50, 2)
        norm = {d: math.sqrt(sum(n * n for n in v.values())) for d, v in profiles.items()}
        expected = {}
        for a, b in itertools.permutations(profiles, 2):
            sim = sum(n * profiles[b].get(w, 0) for w, n in profiles[a].items()) / (norm[a] * norm[b])
            expected[a] = min(expected.get(a, (1, "")), (-sim, b))
        found = {r["file_name"]: (-r["similarity"], r["nearest"]) for r in similarity.nearest_documents(vectors).collect()}
        assert {d: b for d, (_, b) in found.items()} == {d: b for d, (_, b) in expected.items()}
        assert all(math.isclose(found[d][0], expected[d][0]) for d in expected)
