"""Ranked search over bit-sliced Bloom signatures.

Documents are gathered in blocks of similar size. A block's signature is a table
of bits with a column for each document; a term sets a few rows in the columns
of the documents that hold it, and further rows where it occurs more often. So
the rows of a query's terms tell for all documents of a block at once which
terms they may hold, and how often at most. Weighted and summed, they give an
upper bound of every document's score.

The best documents by these bounds are scored exactly first. That gives each
query a score to beat, and only documents whose bound reaches it are read again.
Signatures are about a quarter as large as the texts, and the larger the table,
the smaller the share of documents that must be read again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexicount.llm.frames import frugal, row_nonce, stored
from lexicount.llm.shingles import mix, word_hashes
from lexicount.runtime import small_side, staged

# Terms are runs of ASCII letters, ASCII digits and anything beyond ASCII.
_BREAKS = np.ones(256, dtype=bool)
_BREAKS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
# A term that occurs this often or more in a document has an entry for it.
LEVELS = np.array([1, 2, 3, 5, 9])
_LEVEL_KEYS = mix(LEVELS.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
# Rows that an entry sets, and rows of a signature for each entry of its
# fullest document: about one absent term in 300 seems present.
HASHES, ROWS_PER_ENTRY = 4, 11
_ROW_KEYS = mix(np.arange(1, HASHES + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
# Documents and bits of a block, at most.
BLOCK_DOCUMENTS, BLOCK_CELLS = 1024, 32_000_000
# Texts hashed together, in bytes; queries answered together, in terms.
PART_BYTES, QUERY_TERMS = 4_000_000, 8_192
# Documents with the highest bounds, as a multiple of the number asked for,
# that are scored first.
FIRST_LOOK = 2

SIGNATURES = "row_keys binary, lengths binary, width long, bits binary, holders binary"


def term_counts(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted hashes of each text's distinct terms, and how often they occur."""
    at = 0
    while at < len(texts):
        part, held = [], 0
        while at < len(texts) and (not part or held < PART_BYTES):
            part.append((texts[at] or "").encode())
            held += len(part[-1])
            at += 1
        starts, hashes = word_hashes(np.frombuffer(b"\n".join(part), dtype=np.uint8), _BREAKS)
        bounds = np.searchsorted(starts, np.cumsum([0] + [len(p) + 1 for p in part])).tolist()
        for a, b in zip(bounds, bounds[1:]):
            own = np.sort(hashes[a:b])
            first = np.flatnonzero(np.append(True, own[1:] != own[:-1])[: len(own)])
            yield own[first], np.diff(np.append(first, len(own)))


def _rows_of(entries: np.ndarray, width: int) -> np.ndarray:
    """The rows of a signature that each entry sets."""
    return (mix(entries[..., None] ^ _ROW_KEYS) % np.uint64(width)).astype(np.int64)


def _signed_blocks(batches: Iterator[pd.DataFrame], asked: np.ndarray) -> Iterator[pd.DataFrame]:
    for batch in batches:
        entries, lengths, held = [], [], []
        for terms, counts in term_counts(batch["text"].tolist()):
            entries.append(np.concatenate([terms[counts >= n] ^ key for n, key in zip(LEVELS, _LEVEL_KEYS)]))
            lengths.append(int(counts.sum()))
            held.append(np.flatnonzero(np.isin(asked, terms, assume_unique=True)))
        keys, sizes = batch["row_key"].to_numpy(), np.array([len(e) for e in entries])
        order = np.argsort(-sizes, kind="stable")
        order, rows = order[sizes[order] > 0], []
        while len(order):
            width = ROWS_PER_ENTRY * int(sizes[order[0]])
            block, order = np.split(order, [min(len(order), max(1, min(BLOCK_DOCUMENTS, BLOCK_CELLS // width)))])
            cells = np.zeros((width, len(block)), dtype=bool)
            for column, i in enumerate(block):
                cells[_rows_of(entries[i], width).ravel(), column] = True
            holders = np.bincount(np.concatenate([held[i] for i in block]), minlength=len(asked))
            rows.append((
                keys[block].astype("<i8").tobytes(), np.array(lengths)[block].astype("<i8").tobytes(), width,
                np.packbits(cells, axis=1).tobytes(), holders.astype("<i4").tobytes()))
        if rows:
            yield pd.DataFrame(rows, columns=[f.split()[0] for f in SIGNATURES.split(", ")])


@dataclass
class Queries:
    """A group of queries with what their scores need from the corpus.

    terms: sorted hashes; weights: one row for each query, one column for each
    term; documents and words: how many documents hold a term, and how many
    terms all documents hold together.
    """

    ids: list[int | None]
    terms: np.ndarray
    weights: np.ndarray
    documents: int
    words: int

    def length_penalty(self, lengths: np.ndarray) -> np.ndarray:
        """A number that grows with the document's length, 100 for the mean."""
        return 50 + (50 * lengths * self.documents) // max(1, self.words)

    def bounds(self, block: tuple) -> tuple[np.ndarray, np.ndarray]:
        """Row keys of a block's documents, and an upper bound of each
        document's score for each query."""
        keys, lengths, width, bits, _ = block
        keys, lengths = np.frombuffer(keys, dtype="<i8"), np.frombuffer(lengths, dtype="<i8")
        bits = np.frombuffer(bits, dtype=np.uint8).reshape(width, -1)
        level = np.zeros((len(self.terms), len(keys)), dtype=np.int8)
        alive, columns = np.arange(len(self.terms)), None
        for key in _LEVEL_KEYS:
            rows = bits[_rows_of(self.terms[alive] ^ key, width)]
            found = np.bitwise_and.reduce(rows, axis=1)
            columns = found if columns is None else columns & found
            some = columns.any(axis=1)
            alive, columns = alive[some], columns[some]
            level[alive] += np.unpackbits(columns, axis=1, count=len(keys)).view(np.int8)
        most = np.append(LEVELS[1:] - 1.0, np.inf)[:, None]
        most = np.minimum(most, lengths)  # no term occurs more often than there are terms
        values = np.vstack([np.zeros(len(keys)), 1e9 * most / (1000 * most + 20 * self.length_penalty(lengths))]).astype(np.float32)
        values = np.take_along_axis(values, level.astype(np.int64), axis=0)
        return keys, (self.weights.astype(np.float32) @ values) * np.float32(1 + 1e-4)

    def scores(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Exact scores of one document for all queries."""
        own = np.searchsorted(terms, self.terms)
        own[own == len(terms)] = 0
        tf = np.where(terms[own] == self.terms, counts[own], 0) if len(terms) else np.zeros(len(self.terms), dtype=np.int64)
        held = np.flatnonzero(tf)
        tf = tf[held].astype(np.int64)
        parts = (1_000_000_000 * tf) // (1000 * tf + 20 * self.length_penalty(counts.sum()))
        return self.weights[:, held] @ parts


def signatures(docs: DataFrame, asked: np.ndarray) -> DataFrame:
    """Blocks of documents (row_key, text) with their signatures, and how many
    of a block's documents hold each of the `asked` terms."""
    return docs.select("row_key", "text").mapInPandas(frugal(lambda batches: _signed_blocks(batches, asked)), SIGNATURES)


def _weighed(blocks: DataFrame, ids: list, held: list[np.ndarray], asked: np.ndarray) -> Queries:
    """Term weights from the number of documents that hold a term."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        holders, documents, words = np.zeros(len(asked), dtype=np.int64), 0, 0
        for batch in batches:
            for counts, lengths in zip(batch["holders"], batch["lengths"]):
                holders += np.frombuffer(counts, dtype="<i4")
                documents, words = documents + len(lengths) // 8, words + int(np.frombuffer(lengths, dtype="<i8").sum())
        yield pd.DataFrame({"place": np.arange(-2, len(asked)), "n": np.concatenate([[documents, words], holders])})

    sums = blocks.select("holders", "lengths").mapInPandas(add_up, "place int, n long").groupBy("place").agg(F.sum("n").alias("n"))
    n = {r["place"]: r["n"] for r in sums.collect()}
    documents, words = n.get(-2, 0), n.get(-1, 0)
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n.get(i, 0) + 1))) for i in range(len(asked))], dtype=np.int64)
    weights = np.zeros((len(ids), len(asked)), dtype=np.int64)
    for row, terms in enumerate(held):
        places = np.searchsorted(asked, terms)
        weights[row, places] = weight[places]
    return Queries(ids, asked, weights, documents, words)


def _exact(docs: DataFrame, wanted: DataFrame, queries: Queries) -> DataFrame:
    """(query, row_key, doc_id, score) of the wanted pairs (query, row_key)."""
    grouped = staged(wanted.groupBy("row_key").agg(F.collect_list("query").alias("queries")), "documents-to-score")

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [queries.scores(*own)[wanted] for own, wanted in zip(term_counts(batch["text"].tolist()), batch["queries"])]
            if found:
                yield pd.DataFrame({
                    "query": np.concatenate(batch["queries"].to_list()), "score": np.concatenate(found),
                    "row_key": batch["row_key"].repeat([len(f) for f in found]).to_numpy(),
                    "doc_id": batch["doc_id"].astype("Int64").repeat([len(f) for f in found]).to_numpy()})

    chosen = docs.join(small_side(grouped), "row_key").select("row_key", "doc_id", "text", "queries")
    return staged(chosen.mapInPandas(frugal(score), "query int, score long, row_key long, doc_id long"), "exact-scores")


def _answers(docs: DataFrame, items: list, k: int) -> DataFrame:
    """Ranked documents for one group of queries."""
    spark = docs.sparkSession
    held = [terms for terms, _ in term_counts([text for _, text in items])]
    asked = np.unique(np.concatenate([np.empty(0, dtype=np.uint64), *held]))
    blocks = staged(signatures(docs, asked), "signatures")
    queries = _weighed(blocks, [i for i, _ in items], held, asked)

    def leaders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Of all blocks of a task, each query's documents with the highest bounds."""
        best = np.zeros((len(items), 0), dtype=np.float32), np.zeros((len(items), 0), dtype=np.int64)
        for batch in batches:
            for block in batch.itertuples(index=False):
                keys, bounds = queries.bounds(block)
                bounds = np.hstack([best[0], bounds])
                keys = np.hstack([best[1], np.broadcast_to(keys, (len(items), len(keys)))])
                top = np.argsort(-bounds, axis=1, kind="stable")[:, : FIRST_LOOK * k]
                best = np.take_along_axis(bounds, top, 1), np.take_along_axis(keys, top, 1)
        n = best[0].shape[1]
        if n:
            yield pd.DataFrame({"query": np.repeat(np.arange(len(items)), n), "row_key": best[1].ravel(), "bound": best[0].ravel()})

    schema = "query int, row_key long, bound double"
    first = blocks.mapInPandas(leaders, schema).where("bound > 0")
    by_bound = Window.partitionBy("query").orderBy(F.desc("bound"), "row_key")
    first = first.withColumn("place", F.row_number().over(by_bound)).where(F.col("place") <= FIRST_LOOK * k)
    first = _exact(docs, first, queries)
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "row_key")
    reached = first.withColumn("place", F.row_number().over(by_score)).where(F.col("place") == k).select("query", "score").collect()
    to_beat = np.ones(len(items))
    for r in reached:
        to_beat[r["query"]] = max(1, r["score"])

    def possible(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch.itertuples(index=False):
                keys, bounds = queries.bounds(block)
                query, column = np.nonzero(bounds >= to_beat[:, None])
                if len(query):
                    yield pd.DataFrame({"query": query, "row_key": keys[column], "bound": bounds[query, column]})

    left = blocks.mapInPandas(possible, schema).join(first.select("query", "row_key"), ["query", "row_key"], "left_anti")
    scored = first.unionByName(_exact(docs, left, queries)).where("score > 0")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"), "row_key")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = spark.createDataFrame(list(enumerate(queries.ids)), "query int, item_id long")
    return best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def _groups(items: DataFrame) -> Iterator[list]:
    """Queries in groups that have at most about QUERY_TERMS terms."""
    group, held = [], 0
    for row in items.toLocalIterator():
        group.append((row["item_id"], row["text"]))
        held += len(row["text"] or "") // 4 + 1
        if held >= QUERY_TERMS:
            yield group
            group, held = [], 0
    if group:
        yield group


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The k best rows of `docs` (doc_id, text) for each row of `items`
    (item_id, text): item_id, rank (from 1), doc_id, score.

    A term is a run of letters, digits and characters beyond ASCII, with A-Z
    lower-cased. A document's score sums, over the distinct terms of the item
    that it holds, the term's weight (the rarer, the higher) times a factor that
    grows with its number of occurrences, ever more slowly, and shrinks with the
    document's length. Scores are integers. Documents without any of the terms,
    null and empty texts included, are never listed. Equal scores go by doc_id,
    rows without one last; repeated rows are listed one by one, and so are
    repeated items. Terms are compared by 64-bit hashes.

    The signatures hold all terms, but each group of queries counts its own
    terms' documents while they are made, so a second group makes them anew.
    """
    docs = stored(docs)
    keyed = docs.select(row_nonce().alias("row_key"), "doc_id", "text")
    result = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for group in _groups(items.select("item_id", "text")):
        result = result.unionByName(_answers(keyed, group, k))
    return result
