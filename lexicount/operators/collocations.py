"""Word pairs that stand side by side far more often than chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexicount.functions.text import token_array
from lexicount.operators.ranking import top_k
from lexicount.operators.tokens import Cleaning, drop_stopwords, keep_word, normalise
from lexicount.runtime import small_side, staged


def pair_counts(lines: DataFrame, cleaning: Cleaning) -> DataFrame:
    """w1, w2, cnt: pairs of kept words that are neighbours in a line before any
    word is dropped. Each task adds up its pairs before they are moved."""
    words = normalise(lines.select("line"), cleaning.patterns).select(token_array("line").alias("words")).where(F.size("words") > 1)
    n = F.size("words") - 1
    pairs = words.select(F.inline(F.transform(
        F.slice("words", 1, n), lambda word, i: F.struct(word.alias("w1"), F.get("words", i + 1).alias("w2")))))
    pairs = pairs.where(keep_word(cleaning, "w1") & keep_word(cleaning, "w2"))
    counts = pairs.groupBy("w1", "w2").agg(F.count("*").alias("cnt"))
    for word in ("w1", "w2") if cleaning.stopwords is not None else ():
        counts = drop_stopwords(counts, cleaning.stopwords, word)
    return counts.select("w1", "w2", "cnt")


def _cell(observed: Column, row: Column, column: Column, total: Column) -> Column:
    """A cell's part of the log-likelihood; an empty one adds nothing."""
    return F.when(observed > 0, observed * F.log(observed * total / (row * column))).otherwise(0.0)


def collocations(counts: DataFrame, k: int = 100) -> DataFrame:
    """rank, w1, w2, cnt, g2: the k pairs whose association is strongest by the
    log-likelihood ratio of their two-by-two table, rounded to 3 decimals. Only
    pairs more frequent than chance are ranked. counts: see pair_counts."""
    counts = staged(counts, "pair-counts")
    total = counts.agg(F.coalesce(F.sum("cnt"), F.lit(0))).first()[0]
    firsts = staged(counts.groupBy("w1").agg(F.sum("cnt").alias("r")), "first-words")
    seconds = staged(counts.groupBy("w2").agg(F.sum("cnt").alias("c")), "second-words")
    joined = counts.join(small_side(firsts), "w1").join(small_side(seconds), "w2")
    n, both, r, c = (x.cast("double") for x in (F.lit(total), F.col("cnt"), F.col("r"), F.col("c")))
    g2 = 2 * (_cell(both, r, c, n) + _cell(r - both, r, n - c, n) + _cell(c - both, n - r, c, n) + _cell(n - r - c + both, n - r, n - c, n))
    exact = F.col("cnt").cast("decimal(38,0)") * F.lit(total) > F.col("r").cast("decimal(38,0)") * F.col("c")
    scored = joined.where(exact).select("w1", "w2", "cnt", F.round(g2, 3).alias("g2"))
    return top_k(scored, k, score="g2", word="w1", tie=["w2"])
