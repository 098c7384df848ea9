"""Analysis jobs over the corpus: vocabulary statistics, distinctive words,
trends over writing time, pattern and stop-list audits, report comparisons.

Each job takes (spark, base) with base the folder of the store's tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.functions.text import lowercase, token_array
from lexicount.operators import stats
from lexicount.operators.batches import utc_day
from lexicount.operators.counts import count_words
from lexicount.operators.ranking import sort_counts
from lexicount.operators.tokens import Cleaning
from lexicount.plans import reports
from lexicount.plans.corpus import CorpusStore, normalised_lang, with_file_attributes
from lexicount.runtime import checkpoint_root, staged
from lexicount.sources import legacy, lists


def _store(spark: SparkSession, base: str) -> CorpusStore:
    checkpoint_root(spark)
    return CorpusStore(spark, base)


def _doc_counts(store: CorpusStore, cleaning: Cleaning) -> DataFrame:
    """Per-document counts, stored in the shared folder: the operators over them
    read a global scalar (such as the document total) before their main query,
    and both then read the table instead of recounting the corpus."""
    return staged(reports.file_counts(store.lines(), cleaning), "document-counts")


def document_frequency(spark: SparkSession, base: str) -> DataFrame:
    """word, df, cnt under the corpus report's rules."""
    store = _store(spark, base)
    return stats.document_frequency(reports.file_counts(store.lines(), store.corpus_cleaning()))


def file_token_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per document: n_lines, n_tokens (raw), n_kept, n_distinct, ttr."""
    store = _store(spark, base)
    lines = store.lines()
    raw = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.coalesce(F.sum(F.size(token_array(lowercase("line")))), F.lit(0)).cast("bigint").alias("n_tokens"),
    )
    kept = reports.file_counts(lines, store.corpus_cleaning()).groupBy("file_name").agg(
        F.sum("cnt").cast("bigint").alias("n_kept"), F.count(F.lit(1)).alias("n_distinct")
    )
    out = raw.join(kept, "file_name", "left").select(
        "file_name",
        "n_lines",
        "n_tokens",
        F.coalesce("n_kept", F.lit(0)).cast("bigint").alias("n_kept"),
        F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
    )
    return out.withColumn(
        "ttr", F.when(F.col("n_kept") > 0, F.col("n_distinct") / F.col("n_kept")).cast("double")
    )


def words_in_all_files(spark: SparkSession, base: str) -> DataFrame:
    store = _store(spark, base)
    return stats.words_in_all_docs(_doc_counts(store, store.corpus_cleaning()))


def hapax_words(spark: SparkSession, base: str) -> DataFrame:
    """Words occurring once in the corpus, with where: word, file_name, line_no, piece."""
    store = _store(spark, base)
    place = ("file_id", "line_no", "piece")
    # a word's single occurrence is its smallest place; numbers are kept without sorting all tokens
    per_word = store.tokens(store.corpus_cleaning()).groupBy("word").agg(F.count(F.lit(1)).alias("_n"), *[F.min(c).alias(c) for c in place])
    return with_file_attributes(per_word.where("_n = 1"), store, "file_name").select("word", "file_name", "line_no", "piece")


def language_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    """Per declared language (trimmed, lowercased, 'und' when missing):
    n_files (documents with a kept token), n_tokens and n_distinct kept
    words under the corpus report's rules, to size per-language stop lists.

    Tokens are counted per (language, document, word) first, so the hot
    words of a language are combined map-side before any shuffle."""
    store = _store(spark, base)
    toks = with_file_attributes(store.tokens(store.corpus_cleaning()), store, "lang").withColumn(
        "lang", normalised_lang())
    per_doc = count_words(toks, by=["lang", "file_name"])
    return per_doc.groupBy("lang").agg(
        F.count_distinct("file_name").alias("n_files"),
        F.sum("cnt").cast("bigint").alias("n_tokens"),
        F.count_distinct("word").alias("n_distinct"),
    )


def word_length_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Histogram of token lengths (scrubbed, unfiltered tokens)."""
    store = _store(spark, base)
    return stats.length_histogram(count_words(store.raw_tokens()))


def corpus_stop_word_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Words in at least 90% of documents that stop list 'english' lacks."""
    store = _store(spark, base)
    counts = _doc_counts(store, Cleaning(patterns=tuple(store.patterns("punct"))))
    return stats.stop_word_candidates(counts, store.stop_words("english"), 0.9)


def stopword_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Share of corpus tokens each stop list would remove."""
    store = _store(spark, base)
    counts = count_words(store.raw_tokens()).checkpoint(eager=True)
    return stats.stop_list_coverage(counts, store.table("stop_lists"))


def scrub_pattern_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per valid set and pattern: n_matches and n_lines over the lowercased
    corpus, each pattern seeing the previous one's output. All sets are
    measured in one pass over the lines."""
    from lexicount.operators.scrub_audit import pattern_audit

    store = _store(spark, base)
    table = lists.pattern_table(store.table("scrub_patterns"))
    return pattern_audit(store.lines(), table)


def daily_word_counts(spark: SparkSession, base: str) -> DataFrame:
    """day (UTC date of writing), word, cnt."""
    store = _store(spark, base)
    toks = store.tokens(store.corpus_cleaning(), with_times=True).withColumn("day", utc_day("written_at"))
    return stats.daily_counts(toks)


def vocabulary_growth(spark: SparkSession, base: str) -> DataFrame:
    store = _store(spark, base)
    toks = store.tokens(store.corpus_cleaning(), with_times=True).withColumn("day", utc_day("written_at"))
    return stats.vocabulary_growth(stats.daily_counts(toks))


def tf_idf_top_terms(spark: SparkSession, base: str) -> DataFrame:
    store = _store(spark, base)
    return stats.tf_idf(_doc_counts(store, store.corpus_cleaning()), 10)


def characteristic_words(spark: SparkSession, base: str) -> DataFrame:
    store = _store(spark, base)
    toks = with_file_attributes(store.tokens(store.corpus_cleaning()), store, "collection").where(
        F.col("collection").isNotNull()
    )
    return stats.keyness(count_words(toks, by="collection").checkpoint(eager=True), "collection", 10)


def zipf_exponent_fit(spark: SparkSession, base: str) -> DataFrame:
    store = _store(spark, base)
    return stats.rank_frequency_fit(reports.corpus_counts(store.lines(), store.corpus_cleaning()), 1000)


def report_rank_changes(spark: SparkSession, base: str) -> DataFrame:
    """Valid old corpus reports against today's full ranking."""
    store = _store(spark, base)
    raw = store.table("legacy_reports")
    valid = legacy.validate_reports(raw).where("valid").select("report_id")
    parsed, _ = legacy.parse_reports(raw)
    old = parsed.where(F.col("label").isNull()).join(valid, "report_id", "left_semi")
    new = sort_counts(reports.corpus_counts(store.lines(), store.corpus_cleaning()))
    return stats.rank_changes(old, new)


def rollup_consistency_check(spark: SparkSession, base: str) -> DataFrame:
    store = _store(spark, base)
    cleaning = store.file_cleaning()
    lines = store.lines()
    return stats.rollup_check(reports.file_counts(lines, cleaning), reports.corpus_counts(lines, cleaning))


def approx_distinct_words(spark: SparkSession, base: str) -> DataFrame:
    """Estimated vocabulary size (HyperLogLog++, 1% relative deviation)."""
    from lexicount.operators.sketches import approx_distinct

    store = _store(spark, base)
    return approx_distinct(store.tokens(store.corpus_cleaning()))


def approx_distinct_words_by_file(spark: SparkSession, base: str) -> DataFrame:
    from lexicount.operators.sketches import approx_distinct

    store = _store(spark, base)
    return approx_distinct(store.tokens(store.corpus_cleaning()), by="file_name")


def approx_top_words(spark: SparkSession, base: str) -> DataFrame:
    """Words holding at least 0.1% of the kept tokens, with estimated counts,
    from one pass in bounded memory."""
    from lexicount.operators.sketches import heavy_words

    store = _store(spark, base)
    return heavy_words(store.tokens(store.corpus_cleaning()), 0.001)


def approx_count_quantiles(spark: SparkSession, base: str) -> DataFrame:
    from lexicount.operators.sketches import count_quantiles

    store = _store(spark, base)
    return count_quantiles(reports.corpus_counts(store.lines(), store.corpus_cleaning()))


def sampled_word_counts(spark: SparkSession, base: str) -> DataFrame:
    """Corpus counts estimated from a 10% sample of corpus lines."""
    from lexicount.operators.sketches import sampled_counts
    from lexicount.operators.tokens import clean_tokens

    store = _store(spark, base)
    cleaning = store.corpus_cleaning()
    return sampled_counts(store.lines(), lambda df: clean_tokens(df, cleaning), fraction=0.1)


def _profile_vectors(store: CorpusStore) -> DataFrame:
    """Per-document counts of the per-file report restricted to words of at
    least 3 code points that are not integers (the corpus rules)."""
    return _doc_counts(store, store.corpus_cleaning())


def most_similar_file(spark: SparkSession, base: str) -> DataFrame:
    """Each document's most similar other document by cosine of counts."""
    from lexicount.operators.similarity import nearest_documents

    store = _store(spark, base)
    return nearest_documents(_profile_vectors(store))


def similar_file_groups(spark: SparkSession, base: str) -> DataFrame:
    """Near-copy groups: components of links with cosine >= 0.8."""
    from lexicount.operators.similarity import doc_norms, document_groups, grouping_links

    store = _store(spark, base)
    vectors = _profile_vectors(store)
    links = grouping_links(vectors, 0.8)
    groups = document_groups(doc_norms(vectors), links)
    return groups.select(F.col("doc").alias("file_name"), "group_id", "group_size")
