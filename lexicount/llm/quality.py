"""Quality rules with thresholds that adapt to language and source.

Each document is measured once. The measures of all documents of a language
and source go into quantile sketches: counts per logarithmic bin, which give
any quantile within 2% of its value and merge by addition, so counts of new
documents can simply be added to saved ones. A document is rejected when a
measure lies far outside the middle half of its group.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexicount.llm.frames import frugal
from lexicount.runtime import small_side, staged

SPACES, SYMBOLS = b" \t\n\r\x0b\x0c", b"#*$%&|<>"
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50
# Quantile sketches: bin edges grow by this factor, from the smallest value up.
BIN_FACTOR, SMALLEST = 1.04, 1e-4
# A value is far out beyond FENCE times the distance between the quartiles.
FENCE = 3.0
# Groups with fewer documents take the thresholds of their language, and small
# languages those of all documents.
GROUP_DOCUMENTS = 200
# Measures, and the room that a threshold always leaves beyond the quartile, so
# that very even groups don't reject ordinary documents.
MEASURES = {"word_length": 2.0, "symbols": 0.05, "repeated_lines": 0.25, "repeated_words": 0.25}

FEATURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long"


def _repeated_words(words: list[bytes]) -> int:
    """Words inside windows of three words that occur twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    found, inside = Counter(windows), bytearray(len(words))
    for at, window in enumerate(windows):
        if found[window] > 1:
            inside[at : at + 3] = b"\1\1\1"
    return sum(inside)


def measure(text: str | None) -> tuple[int, int, int, int, int, int]:
    """The counts named in FEATURES. Words are separated by ASCII white space;
    n_lines counts the lines that hold a word."""
    data = (text or "").encode()
    words = data.split()
    n_spaces = len(data) - len(data.translate(None, SPACES))
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    return (
        len(words), len(text or "") - n_spaces, len(data) - len(data.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)), _repeated_words(words), len(lines),
    )


def _measured(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    names = [f.split()[0] for f in FEATURES.split(", ")]
    for batch in texts:
        yield pd.DataFrame([measure(t) for t in batch], columns=names)


def features(text: str) -> Column:
    """measure() of the texts in a column."""
    def measured(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        return frugal(_measured)(texts)

    return F.pandas_udf(measured, FEATURES)(text)


def _measures() -> dict[str, Column]:
    def share(part: str, whole: str) -> Column:
        return F.col(part) / F.greatest(F.col(whole), F.lit(1))

    return {
        "word_length": share("word_chars", "n_words"), "symbols": share("n_symbols", "word_chars"),
        "repeated_lines": share("n_dup_lines", "n_lines"), "repeated_words": share("n_repeat_words", "n_words"),
    }


def _base_failed() -> Column:
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    return (F.col("n_words") < MIN_WORDS) | too_repetitive


def quantile_sketches(measured: DataFrame) -> DataFrame:
    """(lang, source, measure, bin, n): how many documents of each group have
    a measure in each bin. Sketches of several tables merge by adding n.
    Documents without words are left out."""
    values = F.array(*[_measures()[m] for m in MEASURES])
    each = measured.where("n_words > 0").select("lang", "source", F.posexplode(values).alias("measure", "value"))
    steps = F.ceil(F.log(F.greatest(F.col("value"), F.lit(SMALLEST)) / SMALLEST) / math.log(BIN_FACTOR))
    return each.groupBy("lang", "source", "measure", steps.cast("int").alias("bin")).agg(F.count("*").alias("n"))


def _quartiles(sketches: DataFrame, keys: list[str]) -> DataFrame:
    """Quartiles of each measure and the number of documents, per group."""
    merged = sketches.groupBy(*keys, "measure", "bin").agg(F.sum("n").alias("n"))
    group = Window.partitionBy(*keys, "measure")
    upto = merged.withColumns({"upto": F.sum("n").over(group.orderBy("bin")), "docs": F.sum("n").over(group)})
    value = F.when(F.col("bin") == 0, 0.0).otherwise(SMALLEST * F.pow(F.lit(BIN_FACTOR), F.col("bin") - 0.5))
    return upto.groupBy(*keys, "measure").agg(
        F.min(F.when(F.col("upto") >= 0.25 * F.col("docs"), value)).alias("low"),
        F.min(F.when(F.col("upto") >= 0.75 * F.col("docs"), value)).alias("high"), F.first("docs").alias("docs"),
    )


def adaptive_thresholds(sketches: DataFrame) -> DataFrame:
    """For each lang and source in `sketches`: `least` and `most`, arrays with
    the allowed range of every measure in the order of MEASURES."""
    levels = [_quartiles(sketches, keys).select(*[F.col(k).alias(f"{k}{i}") for k in keys], "measure", F.struct("low", "high", "docs").alias(f"q{i}"))
              for i, keys in enumerate((["lang", "source"], ["lang"], []))]
    joined = levels[0].join(F.broadcast(levels[2]), "measure").join(
        levels[1].withColumnRenamed("measure", "m1"), F.expr("lang0 <=> lang1 and measure = m1"))
    chosen = F.when(F.col("q0.docs") >= GROUP_DOCUMENTS, F.col("q0")).when(
        F.col("q1.docs") >= GROUP_DOCUMENTS, F.col("q1")).otherwise(F.col("q2"))
    room = F.get(F.array(*[F.lit(r) for r in MEASURES.values()]), F.col("measure"))
    fenced = joined.withColumn("q", chosen).withColumn(
        "reach", F.greatest(FENCE * (F.col("q.high") - F.col("q.low")), room))
    listed = fenced.groupBy(F.col("lang0").alias("of_lang"), F.col("source0").alias("of_source")).agg(
        F.array_sort(F.collect_list(F.struct("measure", (F.col("q.low") - F.col("reach")).alias("least"), (F.col("q.high") + F.col("reach")).alias("most")))).alias("limits"))
    return listed.select("of_lang", "of_source", F.col("limits.least").alias("least"), F.col("limits.most").alias("most"))


def _judged(measured: DataFrame, thresholds: DataFrame) -> DataFrame:
    joined = measured.join(small_side(thresholds), F.expr("lang <=> of_lang and source <=> of_source"), "left")
    usual = F.lit(True)
    for i, value in enumerate(_measures().values()):
        usual = usual & (value <= F.get("most", F.lit(i))) & (value >= F.get("least", F.lit(i)))
    return joined.withColumns({"base_failed": _base_failed(), "kept": ~_base_failed() & F.coalesce(usual, F.lit(False))}).drop(
        "of_lang", "of_source", "least", "most")


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """One row per row of `docs` (doc_id, text, lang, source): doc_id, lang,
    source, the counts of measure(), base_failed and kept.

    Documents with fewer than 50 words, or more than half of whose words lie in
    repeated runs, fail at once; the others are kept if all measures lie within
    their group's thresholds. Null texts have no words and fail. A null
    language or source is a group like any other. Repeated rows count each.
    """
    measured = staged(docs.select("doc_id", "lang", "source", features("text").alias("f")).select(
        "doc_id", "lang", "source", "f.*"), "quality-features")
    sketches = staged(quantile_sketches(measured), "quality-sketches")
    return _judged(measured, staged(adaptive_thresholds(sketches), "quality-thresholds"))


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that quality_verdicts() keeps, with all columns.

    Texts are measured twice, once for the thresholds and once to filter by
    them; this is cheaper than moving every text to a stored verdict.
    """
    measured = docs.select("lang", "source", features("text").alias("f")).select("lang", "source", "f.*")
    thresholds = staged(adaptive_thresholds(staged(quantile_sketches(measured), "quality-sketches")), "quality-thresholds")
    whole = docs.select("lang", "source", F.struct(*docs.columns).alias("__row"), features("text").alias("f"))
    return _judged(whole.select("lang", "source", "__row", "f.*"), thresholds).where("kept").select("__row.*")
