"""Ranking reports written by an older system: parse and validate them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A line parses when it is exactly '<digits>: <word>, <digits>' with ASCII
# digits and a word of non-blank characters. \z (not $) so that a trailing
# CR or newline makes the line fail instead of matching before it.
LEGACY_LINE = r"\A([0-9]+): (\S+), ([0-9]+)\z"


def report_lines(legacy_reports: DataFrame) -> DataFrame:
    """One row per (report_id, line_no); stored copies collapse."""
    return legacy_reports.dropDuplicates(["report_id", "line_no"])


def _parsed_columns(df: DataFrame) -> DataFrame:
    ok = F.col("line").rlike(LEGACY_LINE)
    rank = F.regexp_extract("line", LEGACY_LINE, 1).try_cast("bigint")
    cnt = F.regexp_extract("line", LEGACY_LINE, 3).try_cast("bigint")
    return df.select(
        "report_id",
        "label",
        "line_no",
        "line",
        F.when(ok, rank).alias("rank"),
        F.when(ok, F.regexp_extract("line", LEGACY_LINE, 2)).alias("word"),
        F.when(ok, cnt).alias("cnt"),
    ).withColumn("parsed", F.col("rank").isNotNull() & F.col("cnt").isNotNull())


def parse_reports(legacy_reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed, quarantine).

    parsed: report_id, label, line_no, rank, word, cnt for lines that parse.
    quarantine: report_id, line_no, line for the others (empty lines,
    negative counts, missing commas, trailing blanks or CR...).
    """
    tagged = _parsed_columns(report_lines(legacy_reports))
    parsed = tagged.where("parsed").select("report_id", "label", "line_no", "rank", "word", "cnt")
    quarantine = tagged.where(~F.col("parsed")).select("report_id", "line_no", "line")
    return parsed, quarantine


def validate_reports(legacy_reports: DataFrame) -> DataFrame:
    """One row per report: n_lines, n_parsed, ranks_ok, counts_ok, words_ok, valid.

    ranks_ok: parsed ranks in line order are exactly 1..n_parsed; counts_ok:
    parsed counts never increase along the lines; words_ok: parsed words are
    distinct; valid: every line parsed and all three hold. A report is at
    most a few hundred lines, so the per-report window is small.
    """
    tagged = _parsed_columns(report_lines(legacy_reports))
    parsed = tagged.where("parsed")
    w = Window.partitionBy("report_id").orderBy("line_no")
    checks = parsed.select(
        "report_id",
        "word",
        (F.col("rank") == F.row_number().over(w)).alias("rank_ok"),
        F.coalesce(F.col("cnt") <= F.lag("cnt").over(w), F.lit(True)).alias("cnt_ok"),
    )
    per_parsed = checks.groupBy("report_id").agg(
        F.count(F.lit(1)).alias("n_parsed"),
        F.bool_and("rank_ok").alias("ranks_ok"),
        F.bool_and("cnt_ok").alias("counts_ok"),
        (F.count_distinct("word") == F.count(F.lit(1))).alias("words_ok"),
    )
    per_report = tagged.groupBy("report_id").agg(F.count_distinct("line_no").alias("n_lines"))
    out = per_report.join(per_parsed, "report_id", "left").select(
        "report_id",
        "n_lines",
        F.coalesce("n_parsed", F.lit(0)).cast("bigint").alias("n_parsed"),
        F.coalesce("ranks_ok", F.lit(True)).alias("ranks_ok"),
        F.coalesce("counts_ok", F.lit(True)).alias("counts_ok"),
        F.coalesce("words_ok", F.lit(True)).alias("words_ok"),
    )
    return out.withColumn(
        "valid",
        (F.col("n_parsed") == F.col("n_lines")) & (F.col("n_parsed") > 0)
        & F.col("ranks_ok") & F.col("counts_ok") & F.col("words_ok"),
    )
