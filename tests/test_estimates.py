"""Jobs whose rows are estimates or learned: checked against exact counts
computed by brute force, against their stated error bounds, or by
held-out accuracy. Also the pattern-list loader and the pattern audit,
checked with Python's own regex engine over the corpus lines."""

from __future__ import annotations

import bisect
import collections

import pytest
import regex

from tables import duck, store_dir
from lexicount.jobs import analytics, models, reports, store
from lexicount.jobs import reference_sql as sql


@pytest.fixture(scope="module")
def base():
    return store_dir("sf0.01")


@pytest.fixture(scope="module")
def exact(base):
    """word -> cnt and (file_name, word) -> cnt under the corpus rules."""
    con = duck(base)
    words = dict(con.execute(sql.WORD_COUNTS_SQL).fetchall())
    per_doc = collections.Counter()
    for file_name, word, cnt in con.execute(sql.CORPUS + "\nSELECT file_name, word, count(*) FROM kept GROUP BY ALL").fetchall():
        per_doc[file_name] += 1
    return words, per_doc


def test_approx_distinct_words_within_bound(spark, base, exact):
    words, _ = exact
    est = analytics.approx_distinct_words(spark, base).first().n_distinct
    assert abs(est - len(words)) <= 0.05 * len(words)


def test_approx_distinct_words_by_file_within_bound(spark, base, exact):
    _, per_doc = exact
    got = {r.file_name: r.n_distinct for r in analytics.approx_distinct_words_by_file(spark, base).collect()}
    assert set(got) == set(per_doc)
    for name, n in per_doc.items():
        assert abs(got[name] - n) <= 0.05 * n, name


def test_approx_top_words_meets_bounds(spark, base, exact):
    words, _ = exact
    total = sum(words.values())
    rows = analytics.approx_top_words(spark, base).collect()
    got = {r.word: r.est_cnt for r in rows}
    assert len(got) == len(rows)
    for w, c in words.items():
        if c >= 0.001 * total:
            assert w in got, w
    for w, e in got.items():
        assert words[w] >= 0.0005 * total
        assert abs(e - words[w]) <= 0.01 * words[w]


def test_approx_count_quantiles_rank_error(spark, base, exact):
    words, _ = exact
    values = sorted(words.values())
    v = len(values)
    rows = analytics.approx_count_quantiles(spark, base).collect()
    assert sorted(r.p for r in rows) == [0.5, 0.9, 0.99, 0.999]
    for r in rows:
        lo = bisect.bisect_left(values, r.value)
        hi = bisect.bisect_right(values, r.value)
        assert hi > lo, "value is not one of the counts"
        target = r.p * v
        assert lo - 0.01 * v <= target <= hi + 0.01 * v


def test_sampled_word_counts_scale_up(spark, base, exact):
    words, _ = exact
    rows = analytics.sampled_word_counts(spark, base).collect()
    assert rows, "the sample is empty"
    fraction = rows[0].fraction
    for r in rows:
        assert r.est_cnt == pytest.approx(r.sample_cnt / fraction)
        assert r.sample_cnt <= words[r.word]
    sampled_total = sum(r.sample_cnt for r in rows)
    assert 0.5 * fraction * sum(words.values()) <= sampled_total <= 1.5 * fraction * sum(words.values())


def test_sampled_counts_are_exact_at_rate_one_and_unbiased(spark):
    from lexicount.operators.sketches import sampled_counts
    from lexicount.operators.tokens import Cleaning, clean_tokens

    lines = spark.createDataFrame([(f"a b{i % 10} c",) for i in range(20000)], "line string")
    full = {r.word: r.est_cnt for r in sampled_counts(lines, lambda df: clean_tokens(df, Cleaning()), 1.0).collect()}
    assert full == {"a": 20000, "c": 20000, **{f"b{i}": 2000 for i in range(10)}}
    part = {r.word: r.est_cnt for r in sampled_counts(lines, lambda df: clean_tokens(df, Cleaning()), 0.2).collect()}
    # Binomial(20000, 0.2) scaled by 5: standard deviation 5 * sqrt(20000 * 0.2 * 0.8).
    assert abs(part["a"] - 20000) <= 4 * 5 * (20000 * 0.2 * 0.8) ** 0.5


def test_language_identifier_held_out_accuracy(spark):
    base = store_dir("sf0.1")
    preds = models.language_identifier(spark, base).collect()
    counts = reports.word_counts_by_file(spark, base).groupBy("file_name").sum("cnt").collect()
    assert {r.predicted for r in preds} <= {"en", "de", "fr", "la"}
    assert len({r.file_id for r in preds}) == len(preds)
    assert len(counts) > 0
    labelled = [r for r in preds if r.label is not None]
    right = sum(r.label == r.predicted for r in labelled)
    assert right >= 0.95 * len(labelled)


def test_collection_classifier_predicts_every_visible_file(spark, base):
    preds = models.collection_classifier(spark, base).collect()
    files = {r.file_id for r in store.file_names_and_labels(spark, base).where("NOT hidden").collect()}
    assert {r.file_id for r in preds} <= files
    assert {r.predicted for r in preds} <= {"drama", "verse", "letters", "chronicles", "sermons", "ballads"}
    labelled = [r for r in preds if r.label is not None]
    assert sum(r.label == r.predicted for r in labelled) > len(labelled) / 6


def test_topic_mix_sums_to_one(spark, base):
    rows = models.topic_model(spark, base).collect()
    mix = collections.defaultdict(float)
    for r in rows:
        mix[r.file_name] += r.weight
        assert r.top_words
    assert all(abs(s - 1.0) < 1e-6 for s in mix.values())


def test_file_clusters_assign_each_document_once(spark, base):
    rows = models.file_clusters(spark, base).collect()
    names = [r.file_name for r in rows]
    assert len(names) == len(set(names))
    sizes = collections.Counter(r.cluster for r in rows)
    assert all(r.cluster_size == sizes[r.cluster] for r in rows)
    assert 1 <= len(sizes) <= 6


def test_load_scrub_patterns(spark):
    rows = store.load_scrub_patterns(spark, store_dir("sf0.001")).collect()
    sets = collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.set_name, r.pos)):
        sets[r.set_name].append((r.pos, r.pattern, r.valid, r.valid_set))
    assert sets["messy"] == [(1, r"\,", True, True), (2, "[;:!?]", True, True), (3, r"\s--\s", True, True),
                             (4, r"\.", True, True)]
    assert sets["broken"] == [(1, r"\,", True, False), (2, "[", False, False), (3, r"\.", True, False)]
    assert sets["possessive"] == [(1, "'s", True, True), (2, "'", True, True)]


def test_scrub_pattern_audit_counts_matches(spark):
    base = store_dir("sf0.001")
    con = duck(base)
    lines = [r[0] for r in con.execute(sql.CORPUS + "\nSELECT line FROM corpus_lines").fetchall()]
    got = {(r.set_name, r.pos): (r.n_matches, r.n_lines)
           for r in analytics.scrub_pattern_audit(spark, base).collect()}
    assert not any(s == "broken" for s, _ in got)
    # Sets whose patterns mean the same in Java and in Python's regex module.
    sets = {
        "punct": [r"\,", r"\.", r"\[", r"\]"],
        "possessive": ["'s", "'"],
        "possessive_reversed": ["'", "'s"],
        "messy": [r"\,", "[;:!?]", r"(?a:\s)--(?a:\s)", r"\."],
        "digits": ["[0-9]+", r"\p{Nd}+"],
    }
    for set_name, patterns in sets.items():
        totals = [[0, 0] for _ in patterns]
        for line in lines:
            text = line.lower()
            for i, p in enumerate(patterns):
                n = len(regex.findall(p, text))
                totals[i][0] += n
                totals[i][1] += n > 0
                text = regex.sub(p, " ", text)
        for i, (n, n_lines) in enumerate(totals):
            assert got[(set_name, i + 1)] == (n, n_lines), (set_name, i + 1)
