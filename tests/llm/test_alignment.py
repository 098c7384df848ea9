"""Alignment of two tokenizers against comparing byte ranges one by one."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from lexicount.llm import alignment, jobs


def byte_ranges(text):
    """(id, start, end) of each token of both sides, by the public libraries."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    sizes = alignment.byte_level_side(alignment.read_models(folder)[0]).sizes

    def ranges(text):
        sides = []
        for tokens in (
            [(i, int(sizes[i])) for i in a.encode(" " + text, add_special_tokens=False).ids],
            [(i, 1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode())) for i in b.encode(text)],
        ):
            at, found = 0, []
            for i, n in tokens:
                found.append((i, at, at + n))
                at += n
            sides.append(found)
        whole = text and b.decode(b.encode(text)) == text and all(s[-1][2] == len(text.encode()) + 1 for s in sides)
        return sides if whole else ([], [])

    return [ranges(t or "") for t in text]


def expected(texts):
    counts, rows = Counter(), []
    for a, b in byte_ranges(texts):
        ends = {end: i for i, _, end in b}
        links = [(i, ends[end]) for i, _, end in a if end in ends]
        groups, x, y = [], 0, 0
        for cut in sorted(ends.keys() & {end for _, _, end in a}):
            own = [i for i, _, end in a[x:] if end <= cut], [i for i, _, end in b[y:] if end <= cut]
            x, y = x + len(own[0]), y + len(own[1])
            groups.append("|".join(",".join(map(str, side)) for side in own))
        counts.update(links)
        rows.append((len(a), len(b), links, ";".join(groups)))
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return [(n_a, n_b, len(links), len(links), sum(counts[p] == highest[p[1]] for p in links), sum(counts[p] for p in links),
             hashlib.sha256(groups.encode()).hexdigest() if groups else "") for n_a, n_b, links, groups in rows]


def test_small_table(spark, tmp_path):
    texts = ["", None, "a", "The cat's naïve façade\n\n  costs 12345 €, <|endoftext|> they said.", "▁ odd", "日本語 and  emoji 👩‍🚀\t!",
             "the the the", "the the the", "x" * 3000 + " " * 3000]
    rows = [(i % 7 or None, t, "clash") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, links string").write.parquet(f"{tmp_path}/documents.parquet")
    found = [tuple(r) for r in jobs.align_tokenizers(spark, str(tmp_path)).collect()]
    assert sorted(found, key=str) == sorted([(r[0], *e) for r, e in zip(rows, expected(texts))], key=str)


def test_whole_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scale factors")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    found = {r[0]: tuple(r)[1:] for r in jobs.align_tokenizers(spark, folder).collect()}
    assert len(found) == len(docs)
    assert all(n_links == n_groups and n_best <= n_links <= min(n_a, n_b) for n_a, n_b, n_groups, n_links, n_best, *_ in found.values())
    assert sum(r[0] > 0 for r in found.values()) > 0.9 * len(docs)


def test_overlaps_go_both_ways():
    models = alignment.read_models(os.environ["TOKENIZER_DIR"])
    a, b = alignment.byte_level_side(models[0]), alignment.piece_side(models[1])
    texts = ["unbelievable antidisestablishmentarianism", "pneumonoultramicroscopic 1234567"]
    left, right = (alignment._token_frame(s.encode(texts), s) for s in (a, b))
    found = set(zip(*alignment.overlaps(left, right)[["at_a", "at_b"]].to_numpy().T.tolist()))
    assert found == {(x.at, y.at) for x in left.itertuples() for y in right.itertuples() if x.start < y.end and y.start < x.end}


def test_very_long_white_space():
    side = alignment.byte_level_side(alignment.read_models(os.environ["TOKENIZER_DIR"])[0])
    text = "a" + " " * 1_500_000 + "b"
    assert b"".join(side.tokens[i] for i in side.encode([text])[0]) == f" {text}".encode()
