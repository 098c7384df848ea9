"""Document similarity: nearest document by cosine and near-copy groups.

Exact cosine similarity over all document pairs, computed as a blocked
matrix product. Documents are hashed into blocks, and each block is stored once,
as a packed count matrix. A task reads the blocks it compares from there, so no
word count is copied for each block that it meets. A task emits only its best
candidate per document, or as many links as connect its similar documents, never
a row per shared word or per similar pair, so the output stays proportional to
its documents.

Near-copy groups are the connected components of the link graph, found by
iterated min-label propagation over DataFrames with the lineage cut by
checkpoints.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicount.operators.components import connected_components
from lexicount.operators.stats import scalar
from lexicount.runtime import session_settings, staged

# The block-product functions run in Python workers; pickling this module's
# functions by value means executors need no copy of the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Documents per block: a comparison holds two blocks.
BLOCK_DOCS = 512
# Words whose counts are multiplied at once.
WORDS_AT_ONCE = 2048
# A product of dense columns takes about as long for so many pairs of documents
# as one pair takes when it is looked up.
DENSE_PAIRS = 128

# A task gets its pairs of blocks one by one, and stored blocks of this size.
PAIR_SETTINGS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1", "spark.sql.files.maxPartitionBytes": "64m"}

BLOCK_SCHEMA = "blk int, docs array<string>, norms binary, words binary, ends binary, places binary, counts binary"


def _packed(table: pa.Table) -> pa.Table:
    """One row for a block of (blk, doc, word, cnt): its documents in order of
    name, its words in order, where the entries of each word end, and each
    entry's document and count."""
    docs = table["doc"].combine_chunks().dictionary_encode()
    docs = docs.chunk(0) if isinstance(docs, pa.ChunkedArray) else docs
    names = np.array(docs.dictionary.to_pylist(), dtype=object)
    by_name = np.argsort(names)
    places = np.argsort(by_name)[docs.indices.to_numpy()].astype(np.int32)
    counts, words = table["cnt"].to_numpy(), table["word"].to_numpy()
    order = np.argsort(words)
    words, sizes = np.unique(words, return_counts=True)
    norms = np.sqrt(np.bincount(places, counts**2))
    packed = [norms, words, np.cumsum(sizes), places[order], counts[order]]
    row = [[table["blk"][0].as_py()], [names[by_name].tolist()], *[[column.tobytes()] for column in packed]]
    return pa.table([pa.array(value, kind) for value, kind in zip(row, [pa.int32(), pa.list_(pa.string())] + 5 * [pa.binary()])],
                    names=["blk", "docs", "norms", "words", "ends", "places", "counts"])


def _blocks(vectors: DataFrame, doc: str, n_blocks: int) -> DataFrame:
    """The stored blocks of all documents; words are told by 64-bit hashes."""
    block = F.pmod(F.xxhash64("doc"), F.lit(n_blocks)).cast("int")
    rows = vectors.select(F.col(doc).alias("doc"), F.xxhash64("word").alias("word"), F.col("cnt").cast("double").alias("cnt"))
    return staged(rows.withColumn("blk", block).groupBy("blk").applyInArrow(_packed, BLOCK_SCHEMA), "document-blocks")


def _unpacked(row: dict, side: str) -> tuple:
    """docs, norms, words, first entry and number of entries of each word,
    places and counts of one side of a pair."""
    kinds = {"norms": np.float64, "words": np.int64, "ends": np.int64, "places": np.int32, "counts": np.float64}
    norms, words, ends, places, counts = (np.frombuffer(row[side + name], kind) for name, kind in kinds.items())
    sizes = np.diff(ends, prepend=0)
    return row[f"{side}docs"], norms, words, ends - sizes, sizes, places, counts


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _dots(left: tuple, right: tuple) -> np.ndarray:
    """Inner products of the counts of all documents of two blocks."""
    _, lnorms, lwords, lstarts, lsizes, lplaces, lcounts = left
    _, rnorms, rwords, rstarts, rsizes, rplaces, rcounts = right
    shape = len(lnorms), len(rnorms)
    dots = np.zeros(shape)
    _, li, ri = np.intersect1d(lwords, rwords, assume_unique=True, return_indices=True)
    rare = lsizes[li] * rsizes[ri] * DENSE_PAIRS < shape[0] * shape[1]
    for kept, dense in ((rare, False), (~rare, True)):
        for at in range(0, kept.sum(), WORDS_AT_ONCE):
            a, b = li[kept][at:at + WORDS_AT_ONCE], ri[kept][at:at + WORDS_AT_ONCE]
            le = _ranges(lstarts[a], lsizes[a])
            if dense:
                re = _ranges(rstarts[b], rsizes[b])
                lm, rm = np.zeros((shape[0], len(a))), np.zeros((shape[1], len(b)))
                lm[lplaces[le], np.repeat(np.arange(len(a)), lsizes[a])] = lcounts[le]
                rm[rplaces[re], np.repeat(np.arange(len(b)), rsizes[b])] = rcounts[re]
                dots += lm @ rm.T
            else:  # each entry on the left meets the word's entries on the right
                meets = np.repeat(rsizes[b], lsizes[a])
                re, le = _ranges(np.repeat(rstarts[b], lsizes[a]), meets), np.repeat(le, meets)
                cells = lplaces[le].astype(np.int64) * shape[1] + rplaces[re]
                dots += np.bincount(cells, lcounts[le] * rcounts[re], shape[0] * shape[1]).reshape(shape)
    return dots


def _compared(blocks: DataFrame, found: Callable[..., pd.DataFrame], schema: str) -> DataFrame:
    """What found(left docs, right docs, cosines, whether both are one block)
    returns for each two blocks. Has to run under PAIR_SETTINGS."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                (row,) = batch.slice(at, 1).to_pylist()
                left, right = _unpacked(row, "l_"), _unpacked(row, "r_")
                sims, same = _dots(left, right) / np.outer(left[1], right[1]), row["l_blk"] == row["r_blk"]
                if same:
                    np.fill_diagonal(sims, -np.inf)
                yield pa.RecordBatch.from_pandas(found(left[0], right[0], sims, same), kinds, preserve_index=False)

    kinds = pa.schema([(field.split()[0], pa.float64() if field.endswith("double") else pa.string()) for field in schema.split(", ")])
    left, right = (blocks.select([F.col(c).alias(side + c) for c in blocks.columns]) for side in ("l_", "r_"))
    # of the pairs (a, b) and (b, a) one is compared, in turn, so that tasks get equal shares
    once = F.expr("l_blk = r_blk or (l_blk < r_blk) = ((l_blk + r_blk) % 2 = 0)")
    return left.join(right.hint("shuffle_replicate_nl"), once).mapInArrow(compare, schema)


def _best_of(docs, cands, sims) -> pd.DataFrame:
    """Each row's best column; ties go to the smallest candidate name
    (candidates are sorted, and argmax takes the first maximum)."""
    if sims.shape[1] == 0:
        return pd.DataFrame({"doc": [], "cand": [], "sim": []})
    idx = np.argmax(sims, axis=1)
    best = sims[np.arange(len(docs)), idx]
    ok = np.isfinite(best)
    return pd.DataFrame({"doc": np.asarray(docs)[ok], "cand": np.asarray(cands)[idx[ok]], "sim": best[ok]})


def doc_norms(vectors: DataFrame, doc: str = "file_name") -> DataFrame:
    return vectors.groupBy(F.col(doc).alias("doc")).agg(
        F.sqrt(F.sum(F.col("cnt").cast("double") ** 2)).alias("norm")
    ).where(F.col("norm") > 0)


def _prepare(vectors: DataFrame, doc: str) -> tuple[DataFrame, int, int]:
    vectors = vectors.where(F.col("cnt") > 0)
    n_docs = scalar(vectors.agg(F.count_distinct(doc)))
    return vectors, n_docs, max(1, math.ceil(n_docs / BLOCK_DOCS))


def nearest_documents(vectors: DataFrame, doc: str = "file_name") -> DataFrame:
    """file_name, nearest, similarity: each document's most similar other
    document (ties to the smaller name). vectors: doc, word, cnt."""
    vectors, n_docs, n_blocks = _prepare(vectors, doc)
    spark = vectors.sparkSession
    if n_docs < 2:
        return spark.createDataFrame([], f"{doc} string, nearest string, similarity double")

    def best(ldocs, rdocs, sims, same) -> pd.DataFrame:
        out = [_best_of(ldocs, rdocs, sims)]
        if not same:
            out.append(_best_of(rdocs, ldocs, sims.T))
        return pd.concat(out, ignore_index=True)

    blocks = _blocks(vectors, doc, n_blocks)
    with session_settings(spark, PAIR_SETTINGS):
        pairs = _compared(blocks, best, "doc string, cand string, sim double")
        top = staged(pairs.groupBy("doc").agg(F.min(F.struct((-F.col("sim")).alias("neg"), "cand")).alias("b")), "nearest-documents")
    return top.select(F.col("doc").alias(doc), F.col("b.cand").alias("nearest"), (-F.col("b.neg")).alias("similarity"))


def _spanning(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Positions of links that join the same nodes as all given links do, at
    most one fewer than there are nodes."""
    root: dict[str, str] = {}

    def top(node: str) -> str:
        while (above := root.setdefault(node, node)) != node:
            root[node] = root[above]
            node = above
        return node

    kept = []
    for at, (a, b) in enumerate(zip(left, right)):
        a, b = top(a), top(b)
        if a != b:
            root[b] = a
            kept.append(at)
    return np.array(kept, dtype=int)


def _equal_profiles(vectors: DataFrame, doc: str) -> DataFrame:
    """doc, cand for each document with word counts: cand is the smallest
    document with the same counts, told by two 64-bit hashes of them."""
    hashes = [F.expr(f"bit_xor(xxhash64({seed}, word, cnt))").alias(f"h{seed}") for seed in (1, 2)]
    profiles = vectors.where("cnt > 0").groupBy(F.col(doc).alias("doc")).agg(*hashes)
    smallest = profiles.groupBy("h1", "h2").agg(F.min("doc").alias("cand"))
    return profiles.join(smallest, ["h1", "h2"]).select("doc", "cand")


def grouping_links(vectors: DataFrame, threshold: float, doc: str = "file_name") -> DataFrame:
    """doc, cand: links that connect the same documents as all pairs with
    cosine similarity >= threshold do.

    n copies give n - 1 links and are compared with others only once. Of the
    similar pairs that a task finds, it returns no more than connect them, so
    large groups do not give a link for every pair.
    """
    same = staged(_equal_profiles(vectors, doc), "equal-profiles")
    distinct = vectors.join(same.where("doc = cand").select(F.col("doc").alias(doc)), doc, "left_semi")
    copies = same.where("doc != cand")
    distinct, n_docs, n_blocks = _prepare(distinct, doc)
    if n_docs < 2:
        return copies

    def links(ldocs, rdocs, sims, _) -> pd.DataFrame:
        li, ri = np.nonzero(sims >= threshold - 1e-12)
        a, b = np.asarray(ldocs)[li], np.asarray(rdocs)[ri]
        kept = _spanning(a, b)
        return pd.DataFrame({"doc": a[kept], "cand": b[kept]})

    blocks = _blocks(distinct, doc, n_blocks)
    with session_settings(vectors.sparkSession, PAIR_SETTINGS):
        found = staged(_compared(blocks, links, "doc string, cand string"), "document-links")
    return copies.unionByName(found)


def document_groups(nodes: DataFrame, links: DataFrame, node: str = "doc") -> DataFrame:
    """node, group_id (the smallest node of its component), group_size. A node
    without links is a group of its own."""
    roots = connected_components(links.select(F.col("doc").alias("a"), F.col("cand").alias("b")))
    labels = nodes.select(F.col(node).alias("v")).distinct().join(roots, F.col("v") == F.col("node"), "left")
    labels = staged(labels.select("v", F.coalesce("root", "v").alias("group_id")), "document-groups")
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "group_id").select(F.col("v").alias(node), "group_id", "group_size")
