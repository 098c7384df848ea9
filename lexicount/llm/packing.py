"""Token sequences of one fixed length, packed from whole documents.

Every document ends with an end-of-document token. Documents longer than a
sequence are split into full sequences and a rest; nothing is cut off. The
pieces are packed best-fit-decreasing: longest first, each into the fullest
sequence that still has room. A segment tree over the free lengths finds that
sequence in a few steps, however many are open.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from lexicount.llm.bpe import SPLIT_PATTERN, Tokenizer, rank_table

# Tokens packed together: enough that the sequences left half empty at the end
# hardly count, small enough for any executor.
BLOCK_TOKENS = 4_000_000
PADDING = 0
# tiktoken's matcher gives up on white space of about a million characters, so
# texts with runs of this length take the slower encoder of this package.
_LONG_SPACE = re.compile(r"\s{100000}")


def _encoder(rank_file: bytes) -> Callable[[str | None], np.ndarray]:
    ranks = rank_table(rank_file)
    coder = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    end = np.array([max(ranks.values()) + 1], dtype=np.uint32)

    def encode(text: str | None) -> np.ndarray:
        """Ids of a text with the end-of-document id."""
        if not text:
            return end
        if len(text) >= 100_000 and _LONG_SPACE.search(text):
            ids = np.frombuffer(Tokenizer(rank_file).encode_all([text])[0], dtype="<u4")
        else:
            ids = coder.encode_to_numpy(text, disallowed_special=())
        return np.append(ids, end).astype(np.uint32)

    return encode


class FreeLengths:
    """Open sequences by free length, as a segment tree of counts."""

    def __init__(self, length: int) -> None:
        self.size = 1 << length.bit_length()
        self.counts = [0] * (2 * self.size)
        self.open: list[list[int]] = [[] for _ in range(length + 1)]

    def add(self, free: int, sequence: int) -> None:
        self.open[free].append(sequence)
        node = free + self.size
        while node:
            self.counts[node] += 1
            node >>= 1

    def take(self, needed: int) -> tuple[int, int] | None:
        """Remove and return (free length, sequence) of a sequence with the
        least room that is enough, or None."""
        node = needed + self.size
        if not self.counts[node]:
            while node & 1 or not self.counts[node + 1]:  # up, until a right neighbour holds one
                node >>= 1
                if node <= 1:
                    return None
            node += 1
            while node < self.size:
                node = 2 * node if self.counts[2 * node] else 2 * node + 1
        free = node - self.size
        while node:
            self.counts[node] -= 1
            node >>= 1
        return free, self.open[free].pop()


def packed(lengths: list[int], length: int) -> list[list[int]]:
    """Indexes of the pieces of each sequence, best-fit-decreasing. No piece
    may be longer than `length`."""
    tree, sequences = FreeLengths(length), []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = tree.take(lengths[i])
        if found is None:
            found = length, len(sequences)
            sequences.append([])
        free, sequence = found
        sequences[sequence].append(i)
        tree.add(free - lengths[i], sequence)
    return sequences


def _rows(pieces: list[tuple[int | None, int, np.ndarray]], length: int, first: int) -> pd.DataFrame:
    rows = []
    for number, members in enumerate(packed([len(p[2]) for p in pieces], length)):
        chosen = [pieces[i] for i in members]
        sizes = np.array([len(p[2]) for p in chosen])
        ends = np.cumsum(sizes)
        ids, positions = np.full(length, PADDING, dtype="<u4"), np.zeros(length, dtype="<u4")
        ids[: ends[-1]] = np.concatenate([p[2] for p in chosen])
        positions[: ends[-1]] = np.arange(ends[-1]) - np.repeat(ends - sizes, sizes)
        rows.append((
            first + number, ids.tobytes(), positions.tobytes(), np.append(0, ends).tolist(),
            [p[0] for p in chosen], [p[1] for p in chosen],
        ))
    return pd.DataFrame(rows, columns=["sequence_id", "token_ids", "position_ids", "segment_ends", "doc_ids", "parts"])


def packed_sequences(docs: DataFrame, rank_file: bytes, length: int = 4096) -> DataFrame:
    """Rows of an id matrix that holds every token of `docs` (doc_id, text).

    sequence_id; token_ids and position_ids, `length` little-endian unsigned
    32-bit integers each; segment_ends, the cumulative segment lengths from 0;
    doc_ids and parts, the document of each segment and the segment's place in
    that document, from 0. Positions start from 0 again in every segment;
    behind the last one, ids and positions are 0.

    The end-of-document id is the first one that the ranks leave free. Null
    and empty texts consist of it alone, so every row has a segment, rows that
    repeat a doc_id and rows without one included; an empty table gives no
    sequence. Documents are packed with others of their input partition.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = _encoder(rank_file)
        next_id = TaskContext.get().partitionId() << 33
        pieces, held = [], 0
        for batch in batches:
            doc_ids = [None if pd.isna(d) else int(d) for d in batch["doc_id"]]
            for doc_id, text in zip(doc_ids, batch["text"]):
                ids = encode(text)
                pieces += [(doc_id, k, ids[at : at + length]) for k, at in enumerate(range(0, len(ids), length))]
                held += len(ids)
                if held >= BLOCK_TOKENS:
                    rows = _rows(pieces, length, next_id)
                    next_id += len(rows)
                    pieces, held = [], 0
                    yield rows
        if pieces:
            yield _rows(pieces, length, next_id)

    return docs.select("doc_id", "text").mapInPandas(
        pack,
        "sequence_id long, token_ids binary, position_ids binary, segment_ends array<int>, "
        "doc_ids array<long>, parts array<int>",
    )
