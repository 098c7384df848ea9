"""Groups of near-identical documents by similarity sketches.

1. Every text becomes its set of distinct word shingles; texts with equal sets
   count as one from here on.
2. Fast similarity sketching: elements are thrown into the sketch's bins in
   rounds, each round with fresh hashes and higher values than the last, and
   the second half of the rounds aims all elements at one bin each, so every
   bin fills. Agreeing bins estimate the similarity as tightly as independent
   minimum hashes would, for much less hashing.
3. Bands of bins give candidates. They are not listed as pairs: sets that share
   bands gather in blocks of bounded size, and pairs of blocks that share a
   band are compared whole, on the full shingle sets.
4. The links found form the groups.

At a similarity of 0.75, 48 bands of 4 bins miss a link with a probability of
about 1e-8.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicount.llm.frames import frugal, row_nonce, stored
from lexicount.llm.shingles import mix, shingle_sets
from lexicount.operators.components import connected_components
from lexicount.runtime import small_side, staged

BANDS, ROWS = 48, 4
BINS = BANDS * ROWS
SHINGLE_WORDS = 5
# A block holds sets of about this many shingles; each set counts for at least
# SET_COST, so that blocks of tiny texts stay short as well.
BLOCK_SHINGLES, SET_COST = 500_000, 200

_VALUE_BITS = np.uint64(54)
_ROUND_KEYS = mix(np.arange(1, 2 * BINS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BAND_KEYS = mix(np.arange(1, BINS + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)) | np.uint64(1)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Fast similarity sketch of a non-empty set of 64-bit hashes.

    Rounds are computed several at a time for small sets; since later rounds
    have higher values, rounds beyond the one that fills the last bin change
    nothing.
    """
    bins = np.full(BINS, np.iinfo(np.uint64).max, dtype=np.uint64)
    done, empty = 0, True
    while empty and done < 2 * BINS:
        rounds = min(2 * BINS - done, max(1, 4 * BINS // len(shingles)))
        hashes = mix(shingles ^ _ROUND_KEYS[done : done + rounds, None])
        number = np.arange(done, done + rounds)[:, None]
        place = np.where(number < BINS, (hashes % np.uint64(BINS)).astype(np.int64), number - BINS)
        values = (number.astype(np.uint64) << _VALUE_BITS) | (hashes >> np.uint64(10))
        np.minimum.at(bins, place.ravel(), values.ravel())
        done += rounds
        empty = bins.max() == np.iinfo(np.uint64).max
    return bins


def band_keys(bins: np.ndarray) -> np.ndarray:
    """One 64-bit key per band; equal when all bins of the band agree."""
    rows = (mix(bins) * _BAND_KEYS).reshape(BANDS, ROWS)
    return mix(rows.sum(axis=1, dtype=np.uint64)).view(np.int64)


def set_hash(shingles: np.ndarray) -> int:
    """A 64-bit name for a set of shingles, signed as Spark's long is."""
    return int(mix(mix(shingles).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def _sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        names, sizes, bands = [], [], []
        for shingles in shingle_sets(batch["text"].tolist(), SHINGLE_WORDS):
            sizes.append(len(shingles))
            names.append(set_hash(shingles) if len(shingles) else None)
            bands.append(band_keys(sketch(shingles)) if len(shingles) else None)
        yield pd.DataFrame({
            "row_key": batch["row_key"], "doc_id": batch["doc_id"], "set_id": pd.array(names, dtype="Int64"), "n_shingles": sizes, "bands": bands,
        })


def _blocks(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sets that share a band with another one, each with its block, and the
    pairs of blocks to compare.

    A set's home is the smallest set it shares a band with; following homes to
    their own homes twice brings the sets of a group of near copies together.
    A home's sets are dealt into as many blocks as its
    size asks for. Only blocks that meet in some band form a pair.
    """
    keys = sets.select("set_id", "n_shingles", F.posexplode("bands").alias("band", "key"))
    shared = keys.groupBy("band", "key").agg(F.min("set_id").alias("first"), F.max("set_id").alias("last"))
    shared = staged(shared.where("first < last").select("band", "key", "first"), "shared-keys")
    members = staged(keys.join(small_side(shared), ["band", "key"]), "shared-bands")
    homes = members.groupBy("set_id").agg(F.min("first").alias("home"), F.first("n_shingles").alias("n_shingles"))
    homes = staged(homes, "homes")
    for _ in range(2):
        onward = homes.select(F.col("set_id").alias("home"), F.col("home").alias("next"))
        homes = homes.join(small_side(onward), "home").select("set_id", F.col("next").alias("home"), "n_shingles")
        homes = staged(homes, "homes")
    cost = F.greatest(F.col("n_shingles"), F.lit(SET_COST))
    parts = homes.groupBy("home").agg(F.ceil(F.sum(cost) / BLOCK_SHINGLES).alias("parts"))
    placed = homes.join(small_side(staged(parts, "home-parts")), "home").select(
        "set_id", F.xxhash64("home", F.pmod(F.xxhash64("set_id"), F.col("parts"))).alias("block")
    )
    placed = staged(placed, "blocks")
    meeting = members.select("band", "key", "set_id").join(small_side(placed), "set_id")
    meeting = meeting.groupBy("band", "key", "block").agg(F.lit(1).alias("one")).drop("one")
    several = meeting.groupBy("band", "key").agg(F.min("block").alias("low"), F.max("block").alias("high"))
    several = staged(meeting.join(several.where("low < high").select("band", "key"), ["band", "key"]), "meeting-blocks")
    left, right = several.withColumnRenamed("block", "left"), several.withColumnRenamed("block", "right")
    pairs = left.join(right, ["band", "key"]).where("left < right").select("left", "right").distinct()
    paired = staged(pairs, "block-pairs")
    met = paired.select(F.explode(F.array("left", "right")).alias("block")).distinct()
    alone = placed.select("block").distinct().join(met, "block", "left_anti")
    tasks = paired.unionByName(alone.select(F.col("block").alias("left"), F.col("block").alias("right")))
    return placed, tasks.withColumn("task", F.xxhash64("left", "right"))


def _shingled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Shingle sets of the wanted texts as bytes."""
    for batch in batches:
        sets = [shingles.tobytes() for shingles in shingle_sets(batch["text"].tolist(), SHINGLE_WORDS)]
        yield pd.DataFrame({"set_id": batch["set_id"], "block": batch["block"], "shingles": sets})


def linked_groups(sets: list[np.ndarray], percent: int) -> list[int]:
    """For each set the index of a set of its group: sets are linked when
    100 * intersection >= percent * union, and groups follow links.

    A search from each group's first set compares every set reached with all
    sets not yet reached whose size allows a link. One comparison is a single
    pass over their elements.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order], dtype=np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    numbers = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)[1]
    marked = np.zeros(len(numbers), dtype=np.int64)
    group = np.full(len(sets), -1, dtype=np.int64)
    for root in range(len(sets)):
        if group[root] >= 0:
            continue
        group[root], reached = root, [root]
        while reached:
            at = reached.pop()
            size = sizes[at]
            low = np.searchsorted(sizes, -(-percent * size // 100), side="left")
            high = np.searchsorted(sizes, 100 * size // percent, side="right")
            own = numbers[offsets[at] : offsets[at + 1]]
            marked[own] = 1
            common = np.add.reduceat(marked[numbers[offsets[low] : offsets[high]]], offsets[low:high] - offsets[low])
            marked[own] = 0
            near = 100 * common >= percent * (sizes[low:high] + size - common)
            fresh = low + np.flatnonzero(near & (group[low:high] < 0))
            group[fresh] = root
            reached.extend(fresh.tolist())
    result = [0] * len(sets)
    for place, i in enumerate(order):
        result[i] = order[group[place]]
    return result


def _links(percent: int):
    def compare(block: pd.DataFrame) -> pd.DataFrame:
        block = block.drop_duplicates("set_id")
        names = block["set_id"].tolist()
        groups = linked_groups([np.frombuffer(b, dtype=np.uint64) for b in block["shingles"]], percent)
        found = [(names[g], names[i]) for i, g in enumerate(groups) if g != i]
        return pd.DataFrame(found, columns=["a", "b"])

    return compare


def _grouped_rows(docs: DataFrame, percent: int) -> DataFrame:
    """row_key (row_nonce() of the stored() input), doc_id, n_shingles, group_id and
    component_id of every row. Rows without words have no group_id."""
    sketched = docs.select(row_nonce().alias("row_key"), "doc_id", "text").mapInPandas(
        frugal(_sketched), "row_key long, doc_id long, set_id long, n_shingles long, bands array<long>"
    )
    rows = staged(sketched, "sketches")
    sets = rows.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")
    )
    placed, tasks = _blocks(sets.select("set_id", "n_shingles", "bands"))
    firsts = rows.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first_id"), F.min("row_key").alias("row_key"))
    first_ids = staged(firsts, "firsts")
    wanted = staged(placed.join(first_ids, "set_id").select("row_key", "set_id", "block"), "wanted")
    texts = docs.select(row_nonce().alias("row_key"), "text").join(small_side(wanted), "row_key")
    shingles = staged(
        texts.select("text", "set_id", "block").mapInPandas(frugal(_shingled), "set_id long, block long, shingles binary"),
        "shingles",
    )
    tasks = staged(tasks, "comparisons")
    sides = tasks.select("task", F.explode(F.array_distinct(F.array("left", "right"))).alias("block"))
    links = sides.join(shingles, "block").select("task", "set_id", "shingles").groupBy("task").applyInPandas(
        _links(percent), "a long, b long"
    )
    roots = staged(connected_components(links), "roots")
    named = roots.join(first_ids, roots["node"] == first_ids["set_id"])
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    grouped = first_ids.join(
        roots.join(smallest, "root").select(F.col("node").alias("set_id"), "root", "component_id"), "set_id", "left"
    ).select("set_id", F.coalesce("root", "set_id").alias("group_id"), F.coalesce("component_id", "first_id").alias("component_id"))
    named_rows = rows.select("row_key", "doc_id", "set_id", "n_shingles").join(small_side(staged(grouped, "groups")), "set_id", "left")
    component = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return named_rows.select("row_key", "doc_id", "n_shingles", "group_id", component.alias("component_id"))


def near_duplicate_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """One row per row of `docs` (doc_id, text) with its group:
    doc_id, n_shingles (distinct shingles of five words), component_id (the
    smallest doc_id of its group) and kept (whether the row has that doc_id).

    Two documents are linked when 100 * intersection >= percent * union of
    their shingle sets, and groups follow links. Null texts and texts without
    words are alone in their groups. Rows that repeat a doc_id are compared
    like any others; a null doc_id never names a group unless all its members
    have none, and such a row is kept only if it is alone. Other columns are
    ignored.
    """
    return _grouped_rows(stored(docs), percent).select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def without_near_copies(docs: DataFrame, percent: int = 75) -> DataFrame:
    """`docs` with one row of each group of near copies: that with the smallest
    doc_id, or any one of several such rows. Rows without an id stay only if
    their group has no ids, and then one of them. Texts without words stay.
    """
    docs = stored(docs)
    grouped = _grouped_rows(docs, percent).where("group_id is not null").select("row_key", "doc_id", "group_id")
    grouped = staged(grouped, "grouped-rows")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")).alias("first")
    chosen = staged(grouped.groupBy("group_id").agg(first).select("first.row_key"), "chosen-rows")
    copies = staged(grouped.join(small_side(chosen), "row_key", "left_anti").select("row_key"), "near-copies")
    keyed = docs.select(row_nonce().alias("row_key"), F.struct("*").alias("row"))
    return keyed.join(small_side(copies), "row_key", "left_anti").select("row.*")
