"""Learned spans in corpora that hold loose forms. All texts, names and
numbers are made up."""

from __future__ import annotations

import random

from lexicount.llm import pii

SCHEMA = "doc_id long, text string"


def texts(n: int) -> list[tuple[str, list[str]]]:
    """Texts with strict and loose forms, and the loose ones in each."""
    rng, made = random.Random(7), []
    for i in range(n):
        area, rest = rng.randint(200, 999), f"{rng.randint(200, 999)}-{rng.randint(1000, 9999)}"
        loose = [f"({area}) {rest}", f"jo{i} at mail dot org"]
        serial = f"{rng.randint(10**6, 10**8)}"
        made.append((f"call +1 {area} {rest} today, or {loose[0]} later; write to al{i}@post.net or {loose[1]} about part x{serial}f", loose))
    return made


def found_spans(spark, rows: list[str]) -> list[set[str]]:
    docs = spark.createDataFrame(list(enumerate(rows)), SCHEMA)
    found = {r["doc_id"]: r["spans"] for r in pii.personal_data(docs, pii.learn_selector(docs)).collect()}
    return [{text[int(a) : int(b)] for _, a, b in (s.split(":") for s in found[i].split(",") if s)} for i, text in enumerate(rows)]


def test_common_loose_forms_are_found(spark):
    made = texts(300)
    for (text, loose), spans in zip(made, found_spans(spark, [t for t, _ in made])):
        assert set(loose) <= spans
        assert len(spans) == 4, "part numbers are no personal data"


def test_long_documents_teach_their_strict_spans(spark):
    made = texts(60)
    numbers = " ".join(f"x{2_000_000 + 37 * i}f" for i in range(250))
    for (_, loose), spans in zip(made, found_spans(spark, [f"{numbers} {t}" for t, _ in made])):
        assert set(loose) <= spans
