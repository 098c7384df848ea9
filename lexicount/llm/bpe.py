"""Byte-level BPE encoding and decoding with a given table of merge ranks.

A text is split by a pattern into pre-tokens, and each pre-token's bytes are
merged pair by pair, always the pair of lowest rank, the leftmost of equals.
Pre-tokens seen before come from a cache. All others of a batch go through one
queue of ranks together: pre-tokens don't influence each other, so whatever
waits at the lowest rank can merge at once. Very long pre-tokens (a million
letters without a space, say) have a queue each, which keeps their work nearly
linear in their length.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from lexicount.llm.frames import frugal

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# What SPLIT_PATTERN matches in texts of Latin letters (code points below
# U+0250), spelled out in ranges. The standard library's matcher runs this
# several times faster than Unicode properties.
_LETTERS = "A-Za-z\u00aa\u00b5\u00ba\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
_NUMBERS = "0-9\u00b2\u00b3\u00b9\u00bc-\u00be"
_SPACES = r" \t-\r\u0085\u00a0"
_LATIN_PATTERN = re.compile(
    f" ?[{_LETTERS}]+|'(?:s|t|re|ve|m|ll|d)| ?[{_NUMBERS}]+| ?[^{_SPACES}{_LETTERS}{_NUMBERS}]+"
    f"|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+"
)
_NOT_LATIN = re.compile("[^\u0000-\u024f]")
# The cache starts anew before a batch once it exceeds one of these.
CACHED_TOKENS, CACHED_BYTES = 300_000, 16_000_000
# Texts encoded together, in characters: the more, the faster; each takes about
# 40 bytes of memory.
PART_CHARS = 1_000_000
# Pre-tokens of more bytes are merged one by one.
SHORT_BYTES = 64


class RankBits:
    """The set of ranks that wait, in three levels of 64-bit words.

    A bit of one level says that a word of the level below is not zero, so the
    lowest rank is the first set bit of one word per level, whatever the
    number of ranks (up to 262,144).
    """

    def __init__(self) -> None:
        self.top = 0
        self.middle = [0] * 64
        self.bottom = [0] * 4096

    def add(self, rank: int) -> None:
        self.bottom[rank >> 6] |= 1 << (rank & 63)
        self.middle[rank >> 12] |= 1 << (rank >> 6 & 63)
        self.top |= 1 << (rank >> 12)

    def lowest(self) -> int:
        high = (self.top & -self.top).bit_length() - 1
        word = self.middle[high]
        high = high << 6 | (word & -word).bit_length() - 1
        word = self.bottom[high]
        return high << 6 | (word & -word).bit_length() - 1

    def remove(self, rank: int) -> None:
        self.bottom[rank >> 6] &= ~(1 << (rank & 63))
        if not self.bottom[rank >> 6]:
            self.middle[rank >> 12] &= ~(1 << (rank >> 6 & 63))
            if not self.middle[rank >> 12]:
                self.top &= ~(1 << (rank >> 12))


def merged(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one pre-token.

    Tokens form a linked list over the places where they start. A queue entry
    is stale when the pair that starts at its place no longer has its rank.
    """
    whole = ranks.get(piece)
    if whole is not None:
        return [whole]
    n = len(piece)
    after = array("q", range(1, n + 2))
    before = array("q", range(-1, n))
    current = array("q", [-1]) * n  # rank of the pair that starts here
    waiting, buckets = RankBits(), {}

    def push(rank: int, place: int) -> None:
        current[place] = rank
        if rank in buckets:
            heappush(buckets[rank], place)
        else:
            buckets[rank] = [place]
            waiting.add(rank)

    for place in range(n - 1):
        rank = ranks.get(piece[place : place + 2])
        if rank is not None:
            push(rank, place)
    while waiting.top:
        rank = waiting.lowest()
        place = heappop(buckets[rank])
        if not buckets[rank]:
            del buckets[rank]
            waiting.remove(rank)
        if current[place] != rank:
            continue
        gone = after[place]
        end = after[gone]
        current[gone] = -1
        after[place] = end
        if end < n:
            before[end] = place
        for start in (before[place], place):
            if start >= 0:
                middle = after[start]
                rank = ranks.get(piece[start : after[middle]]) if middle < n else None
                current[start] = -1
                if rank is not None:
                    push(rank, start)
    ids, place = [], 0
    while place < n:
        ids.append(ranks[piece[place : after[place]]])
        place = after[place]
    return ids


class PairRanks:
    """Ranks of pairs of token ids, for whole arrays of pairs at once."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        pairs = {
            ranks[token[:cut]] << 32 | ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        self.size = 1 << max(4, (4 * len(pairs)).bit_length())
        self.keys = np.full(self.size, -1, dtype=np.int64)
        self.ranks = np.full(self.size, -1, dtype=np.int64)
        keys = np.fromiter(pairs.keys(), np.int64, len(pairs))
        values = np.fromiter(pairs.values(), np.int64, len(pairs))
        at = self._slots(keys)
        while len(keys):  # each free slot takes one of the pairs that want it; the others try the next slot
            free = self.keys[at] == -1
            self.keys[at[free]], self.ranks[at[free]] = keys[free], values[free]
            left = self.keys[at] != keys
            keys, values, at = keys[left], values[left], (at[left] + 1) % self.size

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(20)).astype(np.int64) & (self.size - 1)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The pairs' ranks; -1 where they don't merge."""
        keys = left << 32 | right
        at = self._slots(keys)
        found = self.keys[at]
        result = np.where(found == keys, self.ranks[at], -1)
        open_ = np.flatnonzero((found != keys) & (found != -1))
        while len(open_):
            at[open_] = (at[open_] + 1) & (self.size - 1)
            found = self.keys[at[open_]]
            hit = found == keys[open_]
            result[open_[hit]] = self.ranks[at[open_[hit]]]
            open_ = open_[~hit & (found != -1)]
        return result


def merged_together(pieces: list[bytes], byte_ids: np.ndarray, pairs: PairRanks) -> list[bytes]:
    """Encoded ids of many short pre-tokens, as merged() gives them one by one.

    They share the linked list and the buckets. The bucket of the lowest rank
    is emptied at once, but for pre-tokens that have several places in it:
    their leftmost merges now and the others wait for the next turn, since a
    merge may make a pair of lower rank.
    """
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    tokens = np.append(byte_ids[np.frombuffer(b"".join(pieces), dtype=np.uint8)], -1)
    n = len(tokens) - 1
    owner = np.append(np.repeat(np.arange(len(pieces)), lengths), -1)
    after, before = np.arange(1, n + 2), np.arange(-1, n)
    ends = np.cumsum(lengths)
    after[ends - 1] = n  # the last place of a list leads to the spare one
    before[ends - lengths] = n
    current = np.full(n + 1, -1)
    alive = np.ones(n + 1, dtype=bool)
    waiting, buckets = RankBits(), {}

    def push(places: np.ndarray) -> None:
        """Compare the pairs that start at `places` and let them wait."""
        current[places] = ranks = pairs.of(tokens[places], tokens[after[places]])
        current[n] = -1
        found = ranks >= 0
        places, ranks = places[found], ranks[found]
        order = np.argsort(ranks, kind="stable")
        places, ranks = places[order], ranks[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        starts = [0, *cuts.tolist(), len(ranks)]
        for a, b, rank in zip(starts, starts[1:], ranks[starts[:-1]].tolist() if len(ranks) else ()):
            if rank in buckets:
                buckets[rank].append(places[a:b])
            else:
                buckets[rank] = [places[a:b]]
                waiting.add(rank)

    push(np.flatnonzero(after[:n] < n))
    while waiting.top:
        rank = waiting.lowest()
        parts = buckets.pop(rank)
        places = np.sort(np.concatenate(parts)) if len(parts) > 1 else parts[0]
        places = places[current[places] == rank]
        owners = owner[places]
        first = np.empty(len(places), dtype=bool)
        first[:1] = True
        np.not_equal(owners[1:], owners[:-1], out=first[1:])
        if first.all():
            waiting.remove(rank)
        else:
            buckets[rank] = [places[~first]]
            places = places[first]
        if len(places):
            gone = after[places]
            end = after[gone]
            tokens[places] = rank
            current[gone] = -1
            alive[gone] = False
            after[places] = end
            before[end] = places
            start = before[places]
            around = np.concatenate([places[end < n], start[start < n]])
            current[places] = -1
            if len(around):
                push(around)
    alive[n] = False
    encoded = tokens[alive].astype("<u4").tobytes()
    bounds = (4 * np.append(0, np.cumsum(np.bincount(owner[:n][alive[:n]], minlength=len(pieces))))).tolist()
    return [encoded[a:b] for a, b in zip(bounds, bounds[1:])]


def rank_table(rank_file: bytes) -> dict[bytes, int]:
    """The ranks in the content of a tiktoken file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}


class _Numbers(dict):
    """Numbers pre-tokens in order of appearance."""

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        return number


class Tokenizer:
    """Encodes and decodes with the ranks of a tiktoken file (its content).
    Ids are little-endian unsigned 32-bit integers."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> None:
        self.ranks = rank_table(rank_file)
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)])
        self.pairs = PairRanks(self.ranks)
        self.matcher = regex.compile(pattern)
        self.latin = _LATIN_PATTERN if pattern == SPLIT_PATTERN else None
        self._forget()

    def _forget(self) -> None:
        self.numbers, self.encoded, self.cached_bytes = _Numbers(), [], 0

    def split(self, text: str) -> list[str]:
        """The text's pre-tokens."""
        if self.latin and not _NOT_LATIN.search(text):
            return self.latin.findall(text)
        return self.matcher.findall(text)

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Ids of each text."""
        if len(self.encoded) > CACHED_TOKENS or self.cached_bytes > CACHED_BYTES:
            self._forget()
        split = [array("I", map(self.numbers.__getitem__, self.split(text))) for text in texts]
        known = len(self.encoded)
        new = [piece.encode() for piece in islice(self.numbers, known, None)]
        self.encoded += [b""] * len(new)
        short = []
        for number, piece in enumerate(new, known):
            if piece not in self.ranks and len(piece) <= SHORT_BYTES:
                short.append(number)
            else:
                self.encoded[number] = array("I", merged(piece, self.ranks)).tobytes()
        if short:
            together = merged_together([new[number - known] for number in short], self.byte_ids, self.pairs)
            for number, ids in zip(short, together):
                self.encoded[number] = ids
        self.cached_bytes += sum(map(len, new))
        return [b"".join(map(self.encoded.__getitem__, numbers)) for numbers in split]

    def decode(self, ids: bytes) -> bytes:
        """UTF-8 bytes of the text that `ids` encode."""
        return b"".join(map(self.tokens.__getitem__, array("I", ids)))


def read_ranks(folder: str, name: str = "byte_bpe_multi_50k.tiktoken") -> bytes:
    with open(os.path.join(folder, name), "rb") as file:
        return file.read()


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive rows whose texts have about PART_CHARS characters."""
    sizes = pc.fill_null(pc.utf8_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // PART_CHARS
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def encode_documents(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """doc_id, n_tokens, ids (little-endian unsigned 32-bit integers) and
    decoded_sha256 (of the bytes decoded from these ids, lowercase hex) of
    every row.

    A null text is encoded like an empty one: no tokens. Texts are split,
    encoded and decoded whole, whatever their length. The digest shows that
    nothing was lost without a second copy of the text; Tokenizer.decode()
    gives the text itself.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(rank_file)
        for batch in (part for whole in batches for part in _parts(whole)):
            ids = tokenizer.encode_all([text or "" for text in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64()),
                "ids": pa.array(ids, pa.binary()),
                "decoded_sha256": pa.array([hashlib.sha256(tokenizer.decode(i)).hexdigest() for i in ids], pa.string()),
            })

    return docs.select("doc_id", "text").mapInArrow(frugal(encode), "doc_id long, n_tokens long, ids binary, decoded_sha256 string")
