"""Dropping lines that many documents share, so that it can be undone.

The exact table has one row per document and long line: who holds what. It
gives each line's reference count, grows by appending the rows of new
documents and shrinks by leaving out those of deleted ones. Cuckoo filters,
one per shard of the lines, hold the lines whose count is high enough to drop.
Each reference meets only the filter of its own shard, which answers for most
lines that these are not shared, without a look at the counts; unlike Bloom
filters they also forget lines whose count falls. A LineIndex keeps both up to
date as documents come and go.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicount.llm.frames import frugal, row_nonce, stored
from lexicount.llm.shingles import mix
from lexicount.runtime import small_side, staged

MIN_CHARS, MIN_DOCUMENTS = 20, 3
SPACES = b" \t\n\r\x0b\x0c"
# Shared lines per filter shard, about, when an index is built.
SHARD_LINES = 100_000
# References tested against a filter in one task, about; a line that very many
# documents hold thus meets several copies of its filter.
TASK_REFERENCES = 200_000

REFERENCES = "key binary, row_key long, doc_id long"


class CuckooFilter:
    """A set of 64-bit hashes with deletion: buckets of four 16-bit
    fingerprints, two possible buckets for each. Never misses a member; takes
    one in about 8,000 others for a member."""

    SLOTS, KICKS = 4, 500

    def __init__(self, capacity: int) -> None:
        buckets = 1 << max(1, int(capacity / (0.85 * self.SLOTS)).bit_length())
        self.table = np.zeros((buckets, self.SLOTS), dtype=np.uint16)

    @classmethod
    def of(cls, hashes: np.ndarray) -> CuckooFilter:
        """A filter of all `hashes`, larger than planned if they don't fit."""
        capacity = len(hashes)
        while True:
            made = cls(capacity)
            if all(made.add(h) for h in hashes.tolist()):
                return made
            capacity = 2 * max(1, capacity)

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mixed, last = mix(hashes.astype(np.uint64)), np.uint64(len(self.table) - 1)
        prints = (mixed >> np.uint64(48)).astype(np.uint16)
        prints[prints == 0] = 1
        first = mixed & last
        return prints, first, first ^ (mix(prints.astype(np.uint64)) & last)

    def _place(self, value: int) -> tuple[int, int, int]:
        prints, first, second = self._places(np.array([value], dtype=np.uint64))
        return int(prints[0]), int(first[0]), int(second[0])

    def add(self, value: int) -> bool:
        """Put in a hash; False if the filter is too full, which loses one."""
        mark, at, other = self._place(value)
        for bucket in (at, other):
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = mark
                return True
        for kick in range(self.KICKS):
            slot = (kick + mark) % self.SLOTS
            mark, self.table[at, slot] = int(self.table[at, slot]), mark
            at ^= int(mix(np.array([mark], dtype=np.uint64))[0]) & (len(self.table) - 1)
            free = np.flatnonzero(self.table[at] == 0)
            if len(free):
                self.table[at, free[0]] = mark
                return True
        return False

    def remove(self, value: int) -> None:
        """Take out a hash that was put in."""
        mark, *buckets = self._place(value)
        for bucket in buckets:
            slots = np.flatnonzero(self.table[bucket] == mark)
            if len(slots):
                self.table[bucket, slots[0]] = 0
                return

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        prints, first, second = self._places(hashes)
        return ((self.table[first] == prints[:, None]) | (self.table[second] == prints[:, None])).any(axis=1)

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        loaded = cls(0)
        loaded.table = np.frombuffer(data, dtype=np.uint16).reshape(-1, cls.SLOTS).copy()
        return loaded


def line_key(line: bytes) -> bytes | None:
    """128-bit hash of a UTF-8 line without outer ASCII white space and with
    A-Z in lower case; None if fewer than MIN_CHARS code points are left."""
    plain = line.strip(SPACES).lower()
    if len(plain) < MIN_CHARS or (len(plain) < 4 * MIN_CHARS and len(plain.decode()) < MIN_CHARS):
        return None
    return xxhash.xxh3_128_digest(plain)


def line_references(docs: DataFrame) -> DataFrame:
    """(key, row_key, doc_id) once per row of `docs`, a stored() table, and
    distinct long line in it."""

    def references(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = [{line_key(line) for line in (text or "").encode().split(b"\n")} - {None} for text in batch["text"]]
            sizes = [len(found) for found in keys]
            yield pd.DataFrame({
                "key": pd.Series([key for found in keys for key in found], dtype=object), "row_key": batch["row_key"].repeat(sizes).to_numpy(),
                "doc_id": batch["doc_id"].astype("Int64").repeat(sizes).to_numpy(),
            })

    return docs.select(row_nonce().alias("row_key"), "doc_id", "text").mapInPandas(frugal(references), REFERENCES)


def shared_lines(references: DataFrame) -> DataFrame:
    """(key, n_docs, keeper) of lines that MIN_DOCUMENTS or more rows hold;
    the largest doc_id keeps them."""
    counts = references.groupBy("key").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
    return counts.where(F.col("n_docs") >= MIN_DOCUMENTS)


def _hashes(keys: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(keys), dtype="<u8")[::2].astype(np.uint64)


def filter_shards(shared: DataFrame) -> DataFrame:
    """(shard, filter): the cuckoo filter of each shard's lines (key, shard)."""

    def build(lines: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"shard": lines["shard"][:1], "filter": [CuckooFilter.of(_hashes(lines["key"])).to_bytes()]})

    return shared.select("key", "shard").groupBy("shard").applyInPandas(build, "shard long, filter binary")


def updated_filters(filters: DataFrame, added: DataFrame, removed: DataFrame) -> DataFrame:
    """The filters after lines (key, shard) became shared (`added`) or no longer
    are (`removed`). A filter that overflows is null, to be built anew from the
    counts."""
    changes = added.select("key", "shard", F.lit(False).alias("gone")).unionByName(removed.select("key", "shard", F.lit(True).alias("gone")))

    def update(key: tuple[int], old: pd.DataFrame, lines: pd.DataFrame) -> pd.DataFrame:
        gone = lines["gone"].astype(bool)
        new = _hashes(lines["key"][~gone])
        current = CuckooFilter.from_bytes(old["filter"].iloc[0]) if len(old) else CuckooFilter(len(new))
        for value in _hashes(lines["key"][gone]).tolist():
            current.remove(value)
        fits = all(current.add(value) for value in new.tolist())
        return pd.DataFrame({"shard": [key[0]], "filter": pd.Series([current.to_bytes() if fits else None], dtype=object)})

    return filters.groupBy("shard").cogroup(changes.groupBy("shard")).applyInPandas(update, "shard long, filter binary")


@dataclass
class LineIndex:
    """Who holds which long line (references: key, row_key, doc_id) and the
    filters of shared lines (shard, filter), both stored tables."""

    references: DataFrame
    filters: DataFrame
    shards: int

    @classmethod
    def of(cls, docs: DataFrame) -> LineIndex:
        """The index of `docs` (doc_id, text), a stored() table."""
        references = staged(line_references(docs), "line-references")
        shared = staged(shared_lines(references).select("key"), "shared-lines")
        index = cls(references, shared, max(1, shared.count() // SHARD_LINES))
        index.filters = staged(filter_shards(index._sharded(shared)), "line-filters")
        return index

    def _sharded(self, lines: DataFrame) -> DataFrame:
        return lines.withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(self.shards)))

    def _after(self, references: DataFrame, touched: DataFrame) -> LineIndex:
        """The index with other references, which differ in `touched` keys only.
        Reference counts are compared for these keys alone."""
        touched = staged(touched.select("key").distinct(), "touched-lines")
        before, now = (staged(shared_lines(r.join(small_side(touched), "key", "left_semi")).select("key"), "shared-lines")
                       for r in (self.references, references))
        changed = updated_filters(
            self.filters, self._sharded(now.join(before, "key", "left_anti")), self._sharded(before.join(now, "key", "left_anti")))
        changed = staged(changed, "line-filters")
        full = changed.where("filter is null").select("shard")
        if not full.isEmpty():
            anew = self._sharded(shared_lines(references).select("key")).join(F.broadcast(full), "shard", "left_semi")
            changed = staged(changed.where("filter is not null").unionByName(filter_shards(anew)), "line-filters")
        return LineIndex(references, changed, self.shards)

    def with_documents(self, docs: DataFrame) -> LineIndex:
        """The index after the rows of `docs`, a stored() table, have come."""
        new = staged(line_references(docs), "line-references")
        return self._after(staged(self.references.unionByName(new), "line-references"), new)

    def without_documents(self, deleted: DataFrame) -> LineIndex:
        """The index after the documents in `deleted` (doc_id) have gone."""
        gone = small_side(staged(deleted.select("doc_id").distinct(), "deleted-documents"))
        left = staged(self.references.join(gone, "doc_id", "left_anti").select("key", "row_key", "doc_id"), "line-references")
        return self._after(left, self.references.join(gone, "doc_id", "left_semi"))

    def likely_shared(self) -> DataFrame:
        """References whose line is in its filter, and about one in 8,000
        others."""
        sharded = self._sharded(self.references)
        tasks = sharded.groupBy("shard").agg(F.ceil(F.count("*") / TASK_REFERENCES).alias("tasks"))
        tasks = staged(tasks, "filter-tasks")
        copies = self.filters.join(F.broadcast(tasks), "shard").select(
            "shard", "filter", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)).alias("task"))
        dealt = sharded.join(F.broadcast(tasks), "shard").withColumn("task", F.pmod(F.xxhash64("row_key"), F.col("tasks"))).drop("tasks")

        def test(references: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
            if not len(filters) or not len(references):
                return references[:0].drop(columns=["shard", "task"])
            known = CuckooFilter.from_bytes(filters["filter"].iloc[0])
            return references[known.contains(_hashes(references["key"]))].drop(columns=["shard", "task"])

        return dealt.groupBy("shard", "task").cogroup(copies.groupBy("shard", "task")).applyInPandas(test, REFERENCES)

    def dropped_lines(self) -> DataFrame:
        """(row_key, keys): the lines that each row loses."""
        likely = staged(self.likely_shared(), "likely-shared")
        shared = shared_lines(self.references.join(small_side(staged(likely.select("key").distinct(), "likely-lines")), "key", "left_semi"))
        lost = likely.join(small_side(staged(shared, "shared-lines")), "key").where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        return lost.groupBy("row_key").agg(F.collect_set("key").alias("keys"))


def _without_lines(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for texts, dropped in batches:
        rows = []
        for text, keys in zip(texts, dropped):
            lines = (text or "").encode().split(b"\n")
            kept = lines
            if keys is not None:
                keys = set(map(bytes, keys))
                kept = [line for line in lines if line_key(line) not in keys]
            rows.append((len(lines), len(lines) - len(kept), b"\n".join(kept).decode()))
        yield pd.DataFrame(rows, columns=["n_lines", "n_dropped", "text"])


def without_shared_lines(docs: DataFrame, index: LineIndex | None = None) -> DataFrame:
    """The rows of `docs` (doc_id, text and any others) without the lines that
    they share with others, and with n_lines (before) and n_dropped.

    A line of at least 20 characters, white space and case of A-Z aside, that
    stands in at least 3 rows stays only in the one with the largest doc_id;
    rows that repeat this doc_id all keep it, and any document counts as
    larger than one without doc_id. A null text is one empty line and comes
    back empty. Columns named n_lines or n_dropped are replaced.

    index: that of a larger corpus which holds the rows of `docs`, a stored()
    table; by default `docs` is the whole corpus.
    """
    docs = stored(docs)
    lost = staged((index or LineIndex.of(docs)).dropped_lines(), "dropped-lines")
    lost = lost.select(F.col("row_key").alias("__of"), F.col("keys").alias("__keys"))

    def shortened(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        return frugal(_without_lines)(batches)

    shorten = F.pandas_udf(shortened, "n_lines long, n_dropped long, text string")
    keyed = docs.select(row_nonce().alias("__row"), *[F.col(f"`{c}`") for c in docs.columns if c not in ("n_lines", "n_dropped")])
    result = keyed.join(small_side(lost), F.col("__row") == F.col("__of"), "left").withColumn("__new", shorten("text", "__keys"))
    return result.withColumns({"text": F.col("__new.text"), "n_lines": F.col("__new.n_lines"), "n_dropped": F.col("__new.n_dropped")}).drop(
        "__row", "__of", "__keys", "__new")
