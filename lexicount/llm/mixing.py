"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target in words. Whole copies of all its documents come
first, as often as they fit; a sample of whole documents fills the rest.
Pareto order sampling ranks documents by random odds divided by their
inclusion odds and takes them in that order, which gives unequal inclusion
probabilities and still a sample of fixed size, here in words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexicount.llm.frames import row_nonce, stored
from lexicount.runtime import small_side, staged

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
# Words asked for in all, and the most that any source gives, per word it has.
TOTAL_SHARE, MOST_COPIES = 1.5, 2.0
# Documents below this many words carry little context; their inclusion odds
# shrink in proportion to their length.
FULL_ODDS_WORDS = 100
# So do those of documents that alone would fill more than this share of what
# is sampled, lest one document decides how near the sample gets to the target.
LARGEST_SHARE = 0.02
# Ranks are first counted in this many steps per source; only documents at the
# step where the sample ends are put in order.
STEPS = 65_536


def word_count(text: Column) -> Column:
    """Words of a text; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """`target` words for each row of (source, source_size).

    Sources in order of code points, null last, weigh `weights`, repeated. They
    share TOTAL_SHARE of all words by weight, and none gets more than
    MOST_COPIES times its size; what that leaves over goes to the others by
    weight. So each target is the smaller one of its cap and its weight times
    one common level. With sources in order of cap per weight, the level that
    is left when all earlier ones are full rises up to the right one and never
    exceeds it later: it is the largest. A source without words gets none.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    every = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sizes.withColumn("place", F.row_number().over(order) - 1).select(
        "source", "source_size", F.get(every, F.col("place") % len(weights)).alias("weight"),
        (MOST_COPIES * F.col("source_size")).alias("cap"),
    )
    fullest = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before = fullest.rowsBetween(Window.unboundedPreceding, -1)
    onward = fullest.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = TOTAL_SHARE * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    levels = weighed.withColumn("level", left / F.sum("weight").over(onward))
    level = F.max("level").over(everything)
    return levels.select("source", "source_size", F.least("cap", F.col("weight") * level).alias("target"))


def _uniform(seed: int, *columns: Column) -> Column:
    """A number inside (0, 1) from a hash of the columns."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12)
    return (bits + F.lit(0.5)) / F.lit(float(2**52))


def _numbered_copies(sized: DataFrame) -> DataFrame:
    """`again`: 0 for each row, or a running number among rows that agree in
    doc_id, source and text. Equal rows thus draw different numbers, and the
    same ones wherever they are stored. Only repeated rows are sorted."""
    keys = ["doc_id", "source", "text_hash"]
    repeated = sized.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1").select(*[F.col(k).alias(f"of_{k}") for k in keys])
    same = F.expr(" and ".join(f"{k} <=> of_{k}" for k in keys))
    number = F.row_number().over(Window.partitionBy(*keys).orderBy("row_key"))
    copies = staged(sized.join(small_side(staged(repeated, "repeated-rows")), same).select("row_key", number.alias("again")), "row-copies")
    return sized.join(small_side(copies), "row_key", "left").withColumn("again", F.coalesce("again", F.lit(0)))


def mixed_copies(docs: DataFrame, seed: int = 1, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """One row per row of `docs` (doc_id, text, source) with the number of
    whole copies the mix takes: row_key, doc_id, size, source_size, target and
    copies (0, 1 or 2). row_key is row_nonce() of the stored() input.

    The sample of a source ends where the next document would exceed the
    target. The gap that is left goes to the one document not yet sampled whose
    size is nearest to it, if that brings the source closer. Null sources form
    a source of their own. Documents without words have no size to give and
    get whole copies only. Repeated rows are drawn one by one. The draw depends
    on the rows alone, not on the files that hold them or their order.
    """
    sized = staged(
        stored(docs).select(row_nonce().alias("row_key"), "doc_id", "source", word_count(F.col("text")).alias("size"),
                    F.xxhash64("text").alias("text_hash")),
        "document-sizes",
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(staged(totals, "source-sizes"), weights).withColumns({
        "whole": F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))).otherwise(0),
    })
    targets = targets.withColumn("open", F.col("target") - F.col("whole") * F.col("source_size"))
    targets = staged(targets.withColumnRenamed("source", "of"), "targets")
    joined = _numbered_copies(sized).join(small_side(targets), F.expr("source <=> of")).drop("of")

    share = F.col("open") / F.col("source_size")
    drawn = _uniform(seed, F.col("doc_id"), F.col("text_hash"), F.col("again"))
    fitting = F.least(F.col("size") / F.lit(float(FULL_ODDS_WORDS)), LARGEST_SHARE * F.col("open") / F.col("size"), F.lit(1.0))
    odds = share / (1 - share) * fitting
    ratio = drawn / (1 - drawn) / odds
    takes_part = (F.col("open") > 0) & (F.col("size") > 0)
    ranked = joined.withColumn("rank", F.when(takes_part, ratio / (1 + ratio)))
    ranked = staged(ranked.withColumn("step", F.floor(F.col("rank") * STEPS)), "ranked-documents")

    steps = ranked.where("step is not null").groupBy("source", "step").agg(
        F.sum("size").alias("words"), F.first("open").alias("open"))
    upto = Window.partitionBy("source").orderBy("step")
    reached = steps.withColumn("upto", F.sum("words").over(upto))
    last = staged(reached.where("upto > open and upto - words <= open").select(
        F.col("source").alias("of"), F.col("step").alias("last_step"), (F.col("upto") - F.col("words")).alias("earlier")), "last-steps")
    edge = ranked.join(small_side(last), F.expr("source <=> of and step = last_step"))
    in_order = Window.partitionBy("source").orderBy("rank", "row_key")
    edge = edge.withColumn("words", F.col("earlier") + F.sum("size").over(in_order))
    within = staged(edge.where("words <= open").select("row_key", F.lit(True).alias("in_edge")), "edge-documents")
    chosen = (
        ranked.join(small_side(last), F.expr("source <=> of"), "left").join(small_side(within), "row_key", "left")
        .withColumn("sampled", F.expr("step is not null and (last_step is null or step < last_step or in_edge is not null)"))
        .drop("of", "last_step", "earlier", "in_edge")
    )
    chosen = staged(chosen, "sampled-documents")

    gaps = chosen.groupBy("source").agg((F.first("open") - F.sum(F.when(F.col("sampled"), F.col("size")).otherwise(0))).alias("gap"))
    gaps = staged(gaps.withColumnRenamed("source", "of"), "gaps")
    rest = chosen.where("not sampled and step is not null").join(small_side(gaps), F.expr("source <=> of and size < 2 * gap"))
    closest = rest.groupBy("source").agg(
        F.min_by("row_key", F.struct(F.abs(F.col("size") - F.col("gap")), "rank", "row_key")).alias("row_key"))
    closing = staged(closest.select("row_key", F.lit(1).alias("closes")), "closing-documents")
    copies = F.col("whole") + F.col("sampled").cast("int") + F.coalesce("closes", F.lit(0))
    return chosen.join(small_side(closing), "row_key", "left").select(
        "row_key", "doc_id", "size", "source_size", "target", copies.cast("long").alias("copies"))


def mixed_documents(docs: DataFrame, seed: int = 1, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """The rows of `docs`, each as often as the mix takes it."""
    docs = stored(docs)
    copies = staged(mixed_copies(docs, seed, weights).where("copies > 0").select("row_key", "copies"), "copies")
    keyed = docs.select(row_nonce().alias("row_key"), F.struct("*").alias("row"))
    repeated = keyed.join(small_side(copies), "row_key")
    return repeated.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
