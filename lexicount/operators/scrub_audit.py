"""Scrub-pattern audit: how much text each pattern of each set removes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicount.functions.text import lowercase


def pattern_audit(lines: DataFrame, pattern_table: DataFrame, col: str = "line") -> DataFrame:
    """set_name, pos, pattern, n_matches, n_lines for every valid set.

    The (small) pattern lists are read to the driver and turned into one
    projection: each set's patterns run over the line one after the other, as
    in a scrub, and the matches that each one replaces are counted on the way. One pass over
    the lines measures every set; the per-line counts are then exploded and
    summed with a partial aggregate.
    """
    rows = pattern_table.where("valid_set").orderBy("set_name", "pos").collect()
    spark = lines.sparkSession
    if not rows:
        return spark.createDataFrame([], "set_name string, pos bigint, pattern string, n_matches bigint, n_lines bigint")
    by_set: dict[str, list] = {}
    for r in rows:
        by_set.setdefault(r.set_name, []).append(r)
    def step(state, pattern):
        count = F.regexp_count(state["text"], pattern)
        return F.struct(
            F.regexp_replace(state["text"], pattern, F.lit(" ")).alias("text"),
            F.concat(state["counts"], F.array(count)).alias("counts"),
        )

    start = F.struct(lowercase(col).alias("text"), F.array().cast("array<int>").alias("counts"))
    found = []
    for set_name, pats in by_set.items():
        counts = F.aggregate(F.lit([r.pattern for r in pats]), start, step, lambda state: state["counts"])
        found.append(F.struct(
            F.lit(set_name).alias("set_name"), F.lit([r.pos for r in pats]).cast("array<bigint>").alias("pos"),
            F.lit([r.pattern for r in pats]).alias("pattern"), counts.alias("n")))
    sets = lines.where(F.col(col).isNotNull()).select(F.explode(F.array(*found)).alias("s"))
    per_line = sets.select("s.set_name", F.explode(F.arrays_zip("s.pos", "s.pattern", "s.n")).alias("c")).select("set_name", "c.*")
    return per_line.groupBy("set_name", "pos", "pattern").agg(
        F.sum("n").cast("bigint").alias("n_matches"), F.count_if(F.col("n") > 0).alias("n_lines")
    )
