"""Neighbouring words, shared passages, search and collocations on small made-up
texts, with blocks so small that everything crosses their borders."""

from __future__ import annotations

import math
import random

import pytest
from lexicount.operators.collocations import collocations, pair_counts
from lexicount.operators.tokens import Cleaning
from lexicount.plans.publishing import PublishedReports


def made_up_files(seed: int) -> dict[int, list[str]]:
    """Lines of a few files that quote each other; one refrain is in all."""
    pick = random.Random(seed)
    refrain = "so say we all of us tonight".split()
    texts = {}
    for file_id in range(1, 7):
        words = []
        for _ in range(12):
            words += [f"w{pick.randrange(300)}" for _ in range(pick.randrange(9))]
            source = texts.get(pick.randrange(1, 7))
            if source and pick.random() < 0.5:
                at = pick.randrange(len(source))
                words += source[at : at + pick.randrange(3, 25)]
        at = pick.randrange(len(words) + 1)
        texts[file_id] = words[:at] + refrain + words[at:]
    lines = {}
    for file_id, words in texts.items():
        lines[file_id] = []
        while words:
            n = pick.choice([0, 1, 1, 2, 5, 14])
            lines[file_id].append(" ".join(words[:n]))
            words = words[n:]
    return lines


def line_table(spark, files):
    rows = [(f, n + 1, 1, line) for f, own in files.items() for n, line in enumerate(own)]
    return spark.createDataFrame(rows, "file_id long, line_no long, piece long, line string")


def test_collocations_by_hand(spark):
    lines = spark.createDataFrame([("new york of new york",), ("new house york",), ("of of",), (None,)], "line string")
    stop = spark.createDataFrame([("of",)], "word string")
    counts = pair_counts(lines, Cleaning(stopwords=stop, min_len=3))
    assert {tuple(r) for r in counts.collect()} == {("new", "york", 2), ("new", "house", 1), ("house", "york", 1)}
    # Of 4 pairs, 3 begin with new and 3 end with york, so chance alone gives 2.25 of new york. The other two are
    # expected 0.75 times each, and the cells of their tables hold 1, 2, 0 and 1 pairs.
    g2 = round(2 * (2 * math.log(1 / 0.75) + 2 * math.log(2 / 2.25)), 3)
    assert [tuple(r) for r in collocations(counts).collect()] == [(1, "house", "york", 1, g2), (2, "new", "house", 1, g2)]


def test_only_changed_reports_are_written(spark, tmp_path):
    schema = "label string, rank long, word string, cnt long"
    old = [("a", 1, "x", 3), ("b", 1, "x", 2), ("b", 2, "y", 1), ("gone", 1, "z", 1), ("other", 1, "o", 5)]
    new = [("a", 1, "x", 3), ("b", 1, "y", 4), ("b", 2, "w", 1), ("new one", 1, "n", 1)]
    published = PublishedReports(spark.createDataFrame(old, schema), f"{tmp_path}/reports")

    def files():
        return {p.parent.name: (p.name, p.read_text(), p.stat().st_mtime_ns) for p in tmp_path.glob("reports/label=*/part-*")}

    before = files()
    labels = spark.createDataFrame([("a",), ("b",), ("gone",), ("new one",)], "label string")
    changes = published.refresh(spark.createDataFrame(new, schema), labels)
    assert {tuple(r) for r in changes.collect()} == {("b", "changed", 1, 1), ("gone", "removed", 0, 1), ("new one", "new", 1, 0)}
    after = files()
    assert set(after) == {"label=a", "label=b", "label=new one", "label=other"}
    assert all(after[f"label={x}"] == before[f"label={x}"] for x in ("a", "other"))
    assert after["label=b"][1] == "1: y, 4\n2: w, 1\n"
    again = published.refresh(spark.createDataFrame(new, schema), labels)
    assert again.count() == 0 and files() == after
