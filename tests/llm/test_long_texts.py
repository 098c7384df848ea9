"""Texts that are long in unusual ways. All of them are made up."""

from __future__ import annotations

import os
import time

import numpy as np
import pytest

from lexicount.llm import bpe, mixing, packing, pii, toxicity


def test_address_with_a_very_long_part():
    text = "at 1.2.3." + "0" * 5000 + "1 now"
    assert pii.strict_spans(text)[0] == (3, 1, len(text) - 4)
    assert pii.strict_spans("at 1.2.3." + "9" * 5000) == []


def seconds(work, repeats: int) -> float:
    began = time.perf_counter()
    work(repeats)
    return time.perf_counter() - began


@pytest.mark.parametrize("work", [
    lambda n: pii.training_rows("see 10.0.0.7 or 555 0199 22 " * n),
    lambda n: toxicity.term_total(" bad dog" * n + " ", toxicity.Lexicon({" bad ": 3.0, " dog ": 2.0}, ["bad dog"]).automaton()),
], ids=["personal data", "toxic terms"])
def test_time_grows_with_the_hits(work):
    work(10)
    assert seconds(work, 20_000) < 40 * seconds(work, 2_000)


def test_terms_in_excusing_phrases_do_not_count():
    found = toxicity.Lexicon({" bad": 3.0, " dog": 2.0}, ["bad dog"]).automaton()
    assert toxicity.term_total(" bad dog bad cat dog ", found) == 5.0


def test_very_long_white_space_is_packed(spark):
    ranks = bpe.read_ranks(os.environ["TOKENIZER_DIR"])
    text = "a" + " " * 1_500_000 + "b"
    rows = packing.packed_sequences(spark.createDataFrame([(1, text)], "doc_id long, text string"), ranks).collect()
    ids = np.concatenate([np.frombuffer(r["token_ids"], "<u4")[: r["segment_ends"][-1]] for r in sorted(rows, key=lambda r: r["parts"][0])])
    assert bpe.Tokenizer(ranks).decode(ids[:-1].astype("<u4").tobytes()) == text.encode()


def test_the_mix_does_not_depend_on_files(spark, tmp_path):
    rows = [(i % 150, "word " * (i % 150), "ab"[i % 2], "x", 7) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies string, row_key int")
    for parts in (1, 5):
        docs.repartition(parts, "text").write.parquet(f"{tmp_path}/{parts}")
    first, second = (sorted(map(tuple, mixing.mixed_documents(spark.read.parquet(f"{tmp_path}/{p}")).collect())) for p in (1, 5))
    assert first == second and len(first) > 200
