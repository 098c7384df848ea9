"""Corpus statistics over count tables: document frequency, tf-idf,
keyness, vocabulary growth, rank-frequency fits and vocabulary audits.

Inputs are count tables (word counts, per-document counts); every operator
is grouping, joining and windowing over them. Global scalars (document or
token totals) are one-row aggregates fetched as numbers, never tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexicount.operators.counts import count_words
from lexicount.operators.ranking import top_k
from lexicount.runtime import broadcast_if_small, small_side, staged


def scalar(df: DataFrame, default=0):
    """The single value of a one-row, one-column aggregate."""
    row = df.first()
    return default if row is None or row[0] is None else row[0]


def document_frequency(doc_counts: DataFrame, doc: str = "file_name") -> DataFrame:
    """word, df (documents holding it), cnt (corpus occurrences), from
    per-document counts: a second aggregation, no count-distinct needed."""
    return doc_counts.groupBy("word").agg(
        F.count(F.lit(1)).alias("df"), F.sum("cnt").cast("bigint").alias("cnt")
    )


def words_in_all_docs(doc_counts: DataFrame, doc: str = "file_name") -> DataFrame:
    """Words present in every document: word, cnt, min_doc_cnt, n_docs."""
    n_docs = scalar(doc_counts.agg(F.count_distinct(doc)))
    per_word = doc_counts.groupBy("word").agg(
        F.count(F.lit(1)).alias("_df"),
        F.sum("cnt").cast("bigint").alias("cnt"),
        F.min("cnt").alias("min_doc_cnt"),
    )
    return per_word.where(F.col("_df") == n_docs).select(
        "word", "cnt", "min_doc_cnt", F.lit(n_docs).cast("bigint").alias("n_docs")
    )


def tf_idf(doc_counts: DataFrame, k: int = 10, doc: str = "file_name") -> DataFrame:
    """Per document the k words of highest tf * ln(N / df):
    file_name, rank, word, tf, df, score.

    Document frequencies are staged: a small table is broadcast, and in a
    shuffled join Spark can then split a word that most documents hold."""
    n_docs = scalar(doc_counts.agg(F.count_distinct(doc)))
    dfs = staged(doc_counts.groupBy("word").agg(F.count(F.lit(1)).alias("df")), "word-documents")
    scored = doc_counts.join(small_side(dfs), "word").select(
        doc,
        "word",
        F.col("cnt").alias("tf"),
        "df",
        (F.col("cnt") * F.log(F.lit(float(n_docs)) / F.col("df"))).alias("score"),
    )
    return top_k(scored, k, by=doc, score="score").select(doc, "rank", "word", "tf", "df", "score")


def _xlogx_ratio(x, e):
    """x * ln(x / e), with 0 for a zero count."""
    return F.when(x > 0, x * F.log(x / e)).otherwise(F.lit(0.0))


def keyness(group_counts: DataFrame, group: str, k: int = 10) -> DataFrame:
    """Log-likelihood keyness of each word in each group against the rest:
    group, rank, word, a, b, g2 for over-represented words only."""
    totals = group_counts.groupBy(group).agg(F.sum("cnt").alias("C"))
    grand = scalar(totals.agg(F.sum("C")))
    word_totals = group_counts.groupBy("word").agg(F.sum("cnt").alias("_t"))
    rows = (
        group_counts.join(word_totals, "word")
        .join(broadcast_if_small(totals), group)
        .select(
            group,
            "word",
            F.col("cnt").cast("bigint").alias("a"),
            (F.col("_t") - F.col("cnt")).cast("bigint").alias("b"),
            F.col("C").cast("double").alias("C"),
            (F.lit(float(grand)) - F.col("C")).alias("D"),
        )
    )
    a, b, c, d = F.col("a").cast("double"), F.col("b").cast("double"), F.col("C"), F.col("D")
    e1 = c * (a + b) / (c + d)
    e2 = d * (a + b) / (c + d)
    g2 = F.lit(2.0) * (_xlogx_ratio(a, e1) + _xlogx_ratio(b, e2))
    over = (d == 0) | (a / c > b / d)
    scored = rows.where(over).withColumn("g2", g2)
    return top_k(scored, k, by=group, score="g2").select(group, "rank", "word", "a", "b", "g2")


def rank_frequency_fit(counts: DataFrame, top: int = 1000) -> DataFrame:
    """Least-squares fit of ln(cnt) on ln(rank) over the top ranks:
    n_points, slope, intercept, exponent (= -slope), r2."""
    ranked = top_k(counts, top)
    x, y = F.log(F.col("rank").cast("double")), F.log(F.col("cnt").cast("double"))
    fit = ranked.agg(
        F.count(F.lit(1)).alias("n_points"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_r2(y, x).alias("r2"),
    )
    enough = F.col("n_points") >= 2
    return fit.select(
        F.col("n_points").cast("bigint"),
        F.when(enough, F.col("slope")).alias("slope"),
        F.when(enough, F.col("intercept")).alias("intercept"),
        F.when(enough, -F.col("slope")).alias("exponent"),
        F.when(enough, F.col("r2")).alias("r2"),
    )


def daily_counts(tokens: DataFrame, day_col: str = "day") -> DataFrame:
    """day, word, cnt."""
    return count_words(tokens, by=day_col).select(day_col, "word", "cnt")


def vocabulary_growth(daily: DataFrame, day_col: str = "day") -> DataFrame:
    """Per day: n_tokens, n_new (words first seen that day), n_cumulative.
    daily: day, word, cnt, with one row for each word of a day.

    The running sum is a window over days only, one row per calendar day.
    """
    first_day = F.min(day_col).over(Window.partitionBy("word"))
    days = daily.withColumn("_new", (F.col(day_col) == first_day).cast("bigint")).groupBy(day_col).agg(
        F.sum("cnt").cast("bigint").alias("n_tokens"), F.sum("_new").alias("n_new"))
    running = Window.orderBy(day_col).rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("n_cumulative", F.sum("n_new").over(running).cast("bigint")).select(
        day_col, "n_tokens", "n_new", "n_cumulative"
    )


def length_histogram(counts: DataFrame) -> DataFrame:
    """length (code points), n_tokens, n_distinct from a word count table."""
    return counts.groupBy(F.length("word").cast("bigint").alias("length")).agg(
        F.sum("cnt").cast("bigint").alias("n_tokens"), F.count(F.lit(1)).alias("n_distinct")
    )


def stop_list_coverage(counts: DataFrame, stop_lists: DataFrame) -> DataFrame:
    """Per list_name: n_tokens, n_removed (tokens equal to an entry), removed_share."""
    n_tokens = scalar(counts.agg(F.sum("cnt")))
    entries = stop_lists.where(F.length("entry") > 0).select("list_name", F.col("entry").alias("word")).distinct()
    removed = entries.join(counts, "word").groupBy("list_name").agg(F.sum("cnt").alias("n_removed"))
    names = stop_lists.select("list_name").distinct()
    return names.join(removed, "list_name", "left").select(
        "list_name",
        F.lit(n_tokens).cast("bigint").alias("n_tokens"),
        F.coalesce("n_removed", F.lit(0)).cast("bigint").alias("n_removed"),
        F.when(F.lit(n_tokens) > 0, F.coalesce("n_removed", F.lit(0)) / F.lit(n_tokens)).cast("double").alias(
            "removed_share"
        ),
    )


def stop_word_candidates(doc_counts: DataFrame, stop_df: DataFrame, min_share: float = 0.9,
                         doc: str = "file_name") -> DataFrame:
    """Words in at least min_share of documents that the stop list lacks:
    word, df, share, cnt."""
    n_docs = scalar(doc_counts.agg(F.count_distinct(doc)))
    freq = document_frequency(doc_counts, doc)
    out = freq.withColumn("share", F.col("df") / F.lit(float(n_docs))) if n_docs else freq.withColumn(
        "share", F.lit(None).cast("double"))
    out = out.where(F.col("share") >= min_share).join(
        broadcast_if_small(stop_df.select("word").distinct()), "word", "left_anti"
    )
    return out.select("word", "df", "share", "cnt")


def rank_changes(old: DataFrame, new_ranking: DataFrame) -> DataFrame:
    """How words of old rankings moved: report_id, word, old_rank, old_cnt,
    new_rank, new_cnt, delta (old_rank - new_rank; null when gone)."""
    new = new_ranking.select("word", F.col("rank").alias("new_rank"), F.col("cnt").alias("new_cnt"))
    return old.select("report_id", "word", F.col("rank").alias("old_rank"), F.col("cnt").alias("old_cnt")).join(
        new, "word", "left"
    ).select(
        "report_id", "word", "old_rank", "old_cnt", "new_rank", "new_cnt",
        (F.col("old_rank") - F.col("new_rank")).alias("delta"),
    )


def rollup_check(doc_counts: DataFrame, direct_counts: DataFrame) -> DataFrame:
    """One row: n_words, n_mismatched, total_by_file, total_direct."""
    rolled = doc_counts.groupBy("word").agg(F.sum("cnt").alias("_by_file"))
    both = rolled.join(direct_counts.select("word", F.col("cnt").alias("_direct")), "word", "full")
    return both.agg(
        F.count(F.lit(1)).alias("n_words"),
        F.count_if(~F.coalesce(F.col("_by_file") == F.col("_direct"), F.lit(False))).alias("n_mismatched"),
        F.coalesce(F.sum("_by_file"), F.lit(0)).cast("bigint").alias("total_by_file"),
        F.coalesce(F.sum("_direct"), F.lit(0)).cast("bigint").alias("total_direct"),
    )
