"""What the lexicon learns from labelled texts. All texts are made up."""

from __future__ import annotations

import random

from lexicount.llm import toxicity


def learned(spark, texts: list[tuple[str, int]]) -> toxicity.Lexicon:
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(texts)], "doc_id long, toxic int")
    return toxicity.learn_lexicon(docs, labels)


def test_only_mostly_clean_pairs_excuse(spark):
    insults = [(f"you grobnik number{i}", 1) for i in range(60)]
    clean = [("they said you grobnik once", 0)] * 4 + [("the harmless grobnik valley", 0)] * 5
    lexicon = learned(spark, insults + clean + [(f"a fine day{i}", 0) for i in range(200)])
    assert "you grobnik" not in lexicon.phrases
    assert {"harmless grobnik", "grobnik valley"} <= set(lexicon.phrases)


def test_rare_insults_stay_beside_a_rich_vocabulary(spark):
    rng = random.Random(3)
    words = " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxy", k=9)) for _ in range(1500))
    texts = [(f"{words} {'zzgrob' if i < 4 else ''}", 1) for i in range(12)]
    lexicon = learned(spark, texts + [(f"a fine day{i}", 0) for i in range(200)])
    assert toxicity.term_total(" zzgrob ", lexicon.automaton()) > 0
