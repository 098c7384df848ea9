"""Aligning the tokens that two tokenizers give for the same texts.

Both sides cover a text's bytes without gaps, so a token's neighbours on the
other side follow from byte offsets alone. For each token start an ordered merge
finds the other side's token that covers it; both directions together give all
overlaps. Where two tokens end at the same byte, the text can be cut into groups
that mean the same on both sides, and the two tokens are linked.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicount.llm.bpe import SPLIT_PATTERN
from lexicount.llm.frames import frugal, row_nonce
from lexicount.runtime import small_side, staged

# Characters aligned together; each takes about 200 bytes of memory.
PART_CHARS = 500_000
# Link keys hold the first side's id above this many bits for the second's.
ID_BITS = 24
# tiktoken's matcher gives up on white space of about a million characters.
_LONG_SPACE = re.compile(r"\s{100000}")

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, links array<long>, times array<int>"


@dataclass
class Side:
    """A tokenizer: its ids for texts that get a space in front, and the bytes
    of each id."""

    encode: Callable[[list[str]], list[list[int]]]
    tokens: list[bytes]

    def __post_init__(self) -> None:
        self.sizes = np.array([len(t) for t in self.tokens])


def byte_level_side(model: bytes) -> Side:
    """Byte-level BPE from the content of a tokenizers file (JSON).

    Such files write each byte as a printable character: itself if it is one,
    else one of those from U+0100 on, in order. Special tokens are ignored, so
    their strings in a text are encoded like any other.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    spec = json.loads(model)
    special = {t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if i not in special}
    tokens = [b""] * (1 + max(ranks.values()))
    for token, i in ranks.items():
        tokens[i] = token
    coder = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode_slowly(text: str) -> list[int]:
        patient = tokenizers.Tokenizer.from_str(model.decode())
        patient.encode_special_tokens = True
        return patient.encode(text, add_special_tokens=False).ids

    def encode(texts: list[str]) -> list[list[int]]:
        return [encode_slowly(" " + t) if len(t) >= 100_000 and _LONG_SPACE.search(t) else coder.encode_ordinary(" " + t) for t in texts]

    return Side(encode, tokens)


def piece_side(model: bytes) -> Side:
    """A sentencepiece model (its content), which adds the space itself."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    tokens = [
        bytes([int(piece[3:5], 16)]) if processor.is_byte(i) else piece.replace("▁", " ").encode()
        for i in range(processor.vocab_size()) for piece in [processor.id_to_piece(i)]]
    return Side(lambda texts: processor.encode(texts, num_threads=1), tokens)


def read_models(folder: str) -> tuple[bytes, bytes]:
    """The contents of the byte-level and the sentencepiece model."""
    contents = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(folder, name), "rb") as file:
            contents.append(file.read())
    return contents[0], contents[1]


def _token_frame(ids: list[list[int]], side: Side) -> pd.DataFrame:
    """One row per token: doc, id and the bytes it covers, counted over all
    texts together."""
    flat = np.fromiter((i for own in ids for i in own), np.int64, sum(map(len, ids)))
    ends = np.cumsum(side.sizes[flat])
    doc = np.repeat(np.arange(len(ids)), [len(own) for own in ids])
    return pd.DataFrame({"doc": doc, "id": flat, "start": ends - side.sizes[flat], "end": ends, "at": np.arange(len(flat))})


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """Pairs of overlapping tokens (rows of a and b), each once."""
    over = pd.merge_asof(a, b, on="start", by="doc", suffixes=("_a", "_b"))
    under = pd.merge_asof(b.assign(own=b["start"]), a.assign(other=a["start"]), on="start", by="doc", suffixes=("_b", "_a"))
    return pd.concat([over, under[under["own"] != under["other"]]])[["doc", "id_a", "id_b", "end_a", "end_b", "at_a", "at_b"]]


class _Writer:
    """Writes groups of ids as text: a1,a2|b1;a3|b2,b3."""

    def __init__(self, a: Side, b: Side) -> None:
        self.a = np.array([f"{i}{mark}" for mark in ",|" for i in range(len(a.tokens))], dtype=object)
        self.b = np.array([f"{i}{mark}" for mark in ",;" for i in range(len(b.tokens))], dtype=object)

    def write(self, a: pd.DataFrame, b: pd.DataFrame, cuts: np.ndarray, n: int) -> list[str]:
        """The groups of each of n documents. cuts: the sorted ends of all
        groups."""
        group_a, group_b = np.searchsorted(cuts, a["end"]), np.searchsorted(cuts, b["end"])
        upto_a, upto_b = np.cumsum(np.bincount(group_a, minlength=len(cuts))), np.cumsum(np.bincount(group_b, minlength=len(cuts)))
        parts = np.empty(len(a) + len(b), dtype=object)
        last_a, last_b = np.isin(a["end"], cuts), np.isin(b["end"], cuts)
        parts[np.arange(len(a)) + np.append(0, upto_b)[group_a]] = self.a[a["id"] + last_a * (len(self.a) // 2)]
        parts[np.arange(len(b)) + upto_a[group_b]] = self.b[b["id"] + last_b * (len(self.b) // 2)]
        bounds = np.append(0, np.cumsum(np.bincount(a["doc"], minlength=n) + np.bincount(b["doc"], minlength=n))).tolist()
        return ["".join(parts[x:y].tolist())[:-1] for x, y in zip(bounds, bounds[1:])]


def _aligned(texts: list[str], a: Side, b: Side, writer: _Writer) -> pd.DataFrame:
    """The columns of ALIGNED, but for doc_id."""
    ids_a, ids_b = a.encode(texts), b.encode(texts)
    for i, text in enumerate(texts):
        whole = (" " + text).encode()
        if not text or any(b"".join(map(s.tokens.__getitem__, own[i])) != whole for s, own in ((a, ids_a), (b, ids_b))):
            ids_a[i], ids_b[i] = [], []
    left, right = _token_frame(ids_a, a), _token_frame(ids_b, b)
    pairs = overlaps(left, right)
    # Tokens that end together; a token without bytes may share its end with others.
    linked = pairs[pairs["end_a"] == pairs["end_b"]]
    count = np.bincount(linked["doc"], minlength=len(texts))
    cuts = np.unique(linked["end_a"])
    keys = (linked["doc"].to_numpy() << 2 * ID_BITS) | (linked["id_a"].to_numpy() << ID_BITS) | linked["id_b"].to_numpy()
    keys, times = np.unique(keys, return_counts=True)
    of = np.searchsorted(keys >> 2 * ID_BITS, np.arange(1, len(texts)))
    return pd.DataFrame({
        "n_a": [len(i) for i in ids_a], "n_b": [len(i) for i in ids_b], "n_groups": count, "n_links": count,
        "groups": writer.write(left, right, cuts, len(texts)),
        "links": np.split(keys & ((1 << 2 * ID_BITS) - 1), of), "times": np.split(times.astype(np.int32), of)})


def aligned_documents(docs: DataFrame, byte_level: bytes, pieces: bytes) -> DataFrame:
    """One row per row of `docs` (doc_id, text), with the tokens of a byte-level
    model (A) and a sentencepiece model (B), given as the contents of their
    files: doc_id; n_a and n_b, numbers of tokens; n_groups and n_links; groups,
    the ids of each group as text (a1,a2|b1;a3|b2,b3); links, the distinct linked
    pairs of ids (A's above ID_BITS bits for B's), and times, how often each
    occurs.

    Both sides encode the text with a space in front. Null and empty texts have
    no tokens, and neither do texts that one side can't give back byte by byte.
    Repeated rows and rows without an id are aligned like any others.
    """

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        a, b = byte_level_side(byte_level), piece_side(pieces)
        writer = _Writer(a, b)
        for batch in batches:
            part = batch["text"].str.len().fillna(0).cumsum() // PART_CHARS
            for _, rows in batch.groupby(part.to_numpy(), sort=False):
                found = _aligned([text or "" for text in rows["text"]], a, b, writer)
                found.insert(0, "doc_id", rows["doc_id"].to_numpy())
                yield found

    return docs.select("doc_id", "text").mapInPandas(frugal(align), ALIGNED)


def link_counts(aligned: DataFrame) -> DataFrame:
    """(link, total, best): how often each pair of ids is linked in all of
    `aligned` (links, times), and whether no other pair with the same B id is
    linked more often."""
    each = aligned.select(F.expr("inline(arrays_zip(links, times))"))
    totals = staged(each.groupBy(F.col("links").alias("link")).agg(F.sum("times").alias("total")), "link-counts")
    b_id = F.col("link").bitwiseAND(F.lit((1 << ID_BITS) - 1))
    highest = totals.groupBy(b_id.alias("b_id")).agg(F.max("total").alias("highest"))
    return totals.join(small_side(staged(highest, "best-links")), b_id == F.col("b_id")).select(
        "link", "total", (F.col("total") == F.col("highest")).alias("best"))


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """`aligned`, a stored table, with n_best, the links of a row that no other
    link of their B id exceeds corpus-wide, and count_sum, the corpus-wide
    counts of all its links added up; without links and times."""
    counts = small_side(staged(link_counts(aligned), "link-totals"))
    each = aligned.select(row_nonce().alias("row_key"), F.expr("inline(arrays_zip(links, times))"))
    sums = each.join(counts, F.col("links") == F.col("link")).groupBy("row_key").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("total")).alias("count_sum"))
    rows = aligned.select(row_nonce().alias("row_key"), "*").drop("links", "times")
    return rows.join(small_side(staged(sums, "link-sums")), "row_key", "left").drop("row_key").withColumns({
        "n_best": F.coalesce("n_best", F.lit(0)), "count_sum": F.coalesce("count_sum", F.lit(0))})
