"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import numpy as np
import pytest

from lexicount.llm import jobs, search
from plain import lowered

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def best(docs, items, k):
    held = [(d, Counter(TERM.findall(lowered(t or "")))) for d, t in docs]
    held = [(d, c, sum(c.values())) for d, c in held if c]
    n, words = len(held), sum(size for _, _, size in held)
    df = Counter(t for _, c, _ in held for t in c)
    found = []
    for item_id, text in items:
        terms = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) for t in set(TERM.findall(lowered(text or "")))}
        scores = []
        for doc_id, counts, size in held:
            m = 100 - 50 + (50 * size * n) // words
            score = sum(w * ((10**9 * counts[t]) // (1000 * counts[t] + 20 * m)) for t, w in terms.items() if t in counts)
            scores += [(-score, doc_id is None, doc_id)] if score else []
        found += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return found


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_same_as_scoring_every_document(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    if not os.path.isdir(folder):
        pytest.skip(f"no folder {name}")
    docs, items = (spark.read.parquet(f"{folder}/{t}.parquet").select(c, "text").collect() for t, c in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert sorted(map(tuple, jobs.search_benchmark(spark, folder).collect()), key=str) == sorted(best(docs, items, 50), key=str)


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(search, "QUERY_TERMS", 4)  # several groups of queries
    docs = [(3, "red fox"), (2, "red fox"), (None, "red fox"), (4, None), (5, ""), (6, "RED " * 50_000), (7, "Ärger? fox-red"), (7, "...")]
    items = [(1, "red"), (2, "fox red fox"), (3, None), (4, "ärger Ärger nowhere"), (5, "?"), (5, "fox")]
    rows = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, row_key int")
    asked = spark.createDataFrame(items, "item_id long, text string")
    found = search.ranked_documents(rows, asked, 4).collect()
    assert sorted(map(tuple, found), key=str) == sorted(best(docs, items, 4), key=str)
    assert search.ranked_documents(rows.limit(0), asked).count() == search.ranked_documents(rows, asked.limit(0)).count() == 0


def test_bounds_are_never_too_low():
    random = np.random.default_rng(3)
    texts = [" ".join(f"w{x}" for x in random.zipf(1.3, random.integers(1, 400)) % 500) for _ in range(300)]
    import pandas as pd

    asked = np.unique(np.concatenate([t for t, _ in search.term_counts(texts[:20])]))
    weights = random.integers(0, 9000, (5, len(asked)))
    queries = search.Queries(list(range(5)), asked, weights, 300, sum(len(t.split()) for t in texts))
    exact = np.array([queries.scores(*own) for own in search.term_counts(texts)])
    blocks = search._signed_blocks(iter([pd.DataFrame({"row_key": range(300), "text": texts})]), asked)
    for block in (b for frame in blocks for b in frame.itertuples(index=False)):
        keys, bounds = queries.bounds(block)
        assert (bounds.T >= exact[keys]).all() and (bounds.T < 1.6 * exact[keys] + 2e9).all()
