"""Bounded-memory estimates: distinct words, heavy hitters, count
quantiles and sampled counts.

Distinct counts use Spark's HyperLogLog++ aggregate (a fixed-size sketch
per group, merged map-side), quantiles use the Greenwald-Khanna summary of
percentile_approx, and heavy hitters come from a mergeable sketch of frequent
items.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicount.operators.counts import count_words

# Relative standard deviation of the HyperLogLog++ sketches: 1% gives
# estimates well inside a 5% error bound.
DISTINCT_RSD = 0.01

# percentile_approx accuracy: rank error at most 1/accuracy of the values.
QUANTILE_ACCURACY = 10_000

# Words that the sketch of frequent words tracks, the most that Spark allows.
TRACKED_WORDS = 1_000_000


def approx_distinct(tokens: DataFrame, by: str | None = None, word: str = "word") -> DataFrame:
    """Estimated distinct words ([by,] n_distinct) from one pass over tokens."""
    est = F.approx_count_distinct(word, DISTINCT_RSD).cast("double").alias("n_distinct")
    return tokens.groupBy(by).agg(est) if by else tokens.agg(est)


def heavy_words(tokens: DataFrame, min_share: float = 0.001, word: str = "word") -> DataFrame:
    """Words holding at least min_share of all tokens: word, est_cnt.

    One pass fills a sketch of frequent items that tracks a bounded number of
    words, whatever the vocabulary. Each estimate is off by at most a few
    millionths of all tokens, so every word above min_share is found and none
    below half of it.
    """
    top = F.expr(f"approx_top_k(`{word}`, {math.ceil(2 / min_share)}, {TRACKED_WORDS})")
    found = tokens.agg(F.count("*").alias("total"), top.alias("top")).select("total", F.inline("top"))
    return found.where(F.col("count") >= 0.75 * min_share * F.col("total")).select(
        F.col("item").alias(word), F.col("count").cast("double").alias("est_cnt"))


def count_quantiles(counts: DataFrame, probs: Sequence[float] = (0.5, 0.9, 0.99, 0.999)) -> DataFrame:
    """p, value: approximate quantiles of the cnt column; each value is one
    of the counts."""
    qs = counts.agg(F.percentile_approx("cnt", list(probs), QUANTILE_ACCURACY).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("q").alias("value"))
    return qs.select(F.explode(pairs).alias("z")).select(
        F.col("z.p").alias("p"), F.col("z.value").cast("double").alias("value")
    )


def sampled_counts(lines: DataFrame, tokenize, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Word counts estimated from a Bernoulli sample of lines:
    word, sample_cnt, est_cnt (= sample_cnt / fraction), fraction.

    `tokenize` turns the sampled lines into kept tokens. Sampling happens
    per task before tokenizing, so only the sample is tokenized and shuffled.
    """
    sample = lines.sample(withReplacement=False, fraction=fraction, seed=seed)
    counts = count_words(tokenize(sample))
    return counts.select(
        "word",
        F.col("cnt").alias("sample_cnt"),
        (F.col("cnt") / F.lit(fraction)).alias("est_cnt"),
        F.lit(fraction).alias("fraction"),
    )
