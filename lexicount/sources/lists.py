"""Stop-word lists and scrub-pattern lists.

Stop words stay a DataFrame and are applied with a broadcast anti join.
Pattern lists are small, ordered and must become literals of the plan, so
they are the one thing collected to the driver.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicount.functions.text import regex_compiles
from lexicount.runtime import BROADCAST_MAX_ROWS, broadcast_if_small


class MissingListError(LookupError):
    """A named stop-word list or pattern set does not exist."""


class InvalidPatternError(ValueError):
    """A pattern set holds an expression that does not compile."""


def stop_words(stop_lists: DataFrame, list_name: str) -> DataFrame:
    """The words a stop list removes: word, first_line.

    Entries are compared as exact strings (no trimming or case folding).
    Empty entries are dropped since no token is empty; blank ones are kept.
    Raises MissingListError when the list does not exist. One bounded job
    checks both that the list exists and that it is small enough to
    broadcast; a larger list is returned unmarked and joined with a shuffle.
    """
    rows = stop_lists.where(F.col("list_name") == list_name)
    n = rows.limit(BROADCAST_MAX_ROWS + 1).count()
    if n == 0:
        raise MissingListError(f"stop list {list_name!r} does not exist")
    words = (
        rows.where(F.length("entry") > 0)
        .groupBy(F.col("entry").alias("word"))
        .agg(F.min("line_no").alias("first_line"))
    )
    return F.broadcast(words) if n <= BROADCAST_MAX_ROWS else words


def read_stopwords(spark: SparkSession, path: str) -> DataFrame:
    """Read a stop-word file, one literal per line: word.

    Raises when the file cannot be read (an unreadable list is an error).
    """
    try:
        df = spark.read.text(path)
        df.limit(1).count()
    except Exception as exc:
        raise MissingListError(f"cannot read stop-word list {path}") from exc
    return broadcast_if_small(df.where(F.length("value") > 0).select(F.col("value").alias("word")).distinct())


def pattern_table(scrub_patterns: DataFrame) -> DataFrame:
    """Every set's patterns after cleaning, with validity.

    set_name, pos (1-based after skipping), pattern, valid, valid_set. Empty
    patterns and repeats of an earlier pattern of the same set are skipped.
    Validity is decided by the JVM regex compiler on the executors.
    """
    first = (
        scrub_patterns.where(F.length("pattern") > 0)
        .groupBy("set_name", "pattern")
        .agg(F.min("line_no").alias("line_no"))
    )
    by_line = Window.partitionBy("set_name").orderBy("line_no")
    whole_set = Window.partitionBy("set_name")
    return (
        first.withColumn("pos", F.row_number().over(by_line).cast("bigint"))
        .withColumn("valid", regex_compiles("pattern"))
        .withColumn("valid_set", F.min(F.col("valid").cast("int")).over(whole_set) == 1)
        .select("set_name", "pos", "pattern", "valid", "valid_set")
    )


def scrub_set(scrub_patterns: DataFrame, set_name: str) -> list[str]:
    """The ordered patterns of one set, ready to apply.

    Patterns in line order; empty lines and repeats of an earlier pattern
    are skipped. Raises MissingListError for an unknown set and
    InvalidPatternError when any pattern of the set does not compile: a
    report never runs with part of its set skipped. One small job reads the
    set's lines with their validity (decided by the JVM regex compiler on
    the executors); ordering and de-duplication of the short list happen
    here.
    """
    rows = (
        scrub_patterns.where(F.col("set_name") == set_name)
        .select("line_no", "pattern", regex_compiles("pattern").alias("valid"))
        .collect()
    )
    if not rows:
        raise MissingListError(f"pattern set {set_name!r} does not exist")
    ordered: list[str] = []
    bad: list[str] = []
    for r in sorted(rows, key=lambda r: r.line_no):
        if r.pattern and r.pattern not in ordered:
            ordered.append(r.pattern)
            if not r.valid:
                bad.append(r.pattern)
    if bad:
        raise InvalidPatternError(f"pattern set {set_name!r} holds invalid expressions: {bad}")
    return ordered


def read_patterns(spark: SparkSession, path: str) -> list[str]:
    """Read a pattern file, one Java regex per line, in file order.

    Empty lines and repeats are skipped; an invalid expression or an
    unreadable file raises.
    """
    try:
        text = spark.read.text(path, wholetext=True).collect()
    except Exception as exc:
        raise MissingListError(f"cannot read pattern list {path}") from exc
    rows = []
    for (blob,) in text:
        rows.extend(re.split("\r\n|\r|\n", blob))
    out: list[str] = []
    for p in rows:
        if p and p not in out:
            out.append(p)
    if out:
        checks = spark.createDataFrame([(p,) for p in out], "pattern string")
        bad = [r.pattern for r in checks.where(~regex_compiles("pattern")).collect()]
        if bad:
            raise InvalidPatternError(f"pattern list {path} holds invalid expressions: {bad}")
    return out
