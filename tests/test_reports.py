"""Both reports on a two-file mini corpus read from text files, and the
text sources and sinks around them."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lexicount.operators.counts import merge_counts
from lexicount.operators.ranking import sort_counts, top_k
from lexicount.operators.tokens import Cleaning
from lexicount.plans import reports
from lexicount.sources.lines import read_lines
from lexicount.sources.lists import InvalidPatternError, MissingListError, read_patterns, read_stopwords
from lexicount.sources.sinks import parse_ranking, read_ranking, write_ranking

PLAY_ONE = "The king, the KING and the queen.\n[Enter Ghost] 'tis 1600 +42 3.14\n"
PLAY_TWO = "to be or not to be\n\nthe queen\tand the king\n"
PATTERNS = (r"\,", r"\.", r"\[", r"\]")


def write(path, text, binary=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb" if binary else "w", encoding=None if binary else "utf-8") as fh:
        fh.write(text)


@pytest.fixture
def corpus(tmp_out):
    folder = os.path.join(tmp_out, "corpus")
    write(os.path.join(folder, "play-one-1.txt"), PLAY_ONE)
    write(os.path.join(folder, "play-two-2.txt"), PLAY_TWO)
    return folder


@pytest.fixture
def stops(spark):
    return spark.createDataFrame([("the",), ("and",), ("To",)], "word string")


def pairs(df):
    return [f"{r.word}={r.cnt}" for r in df.orderBy("rank").collect()]


def by_label(df):
    out = {}
    for r in df.orderBy("label", "rank").collect():
        out.setdefault(r.label, []).append(f"{r.word}={r.cnt}")
    return out


def test_mini_corpus_reads_five_lines(spark, corpus):
    lines = read_lines(spark, corpus, with_file=True)
    assert lines.count() == 5
    assert sorted({r.file for r in lines.collect()}) == ["play-one-1.txt", "play-two-2.txt"]


def test_corpus_report_without_lists(spark, corpus):
    lines = read_lines(spark, corpus)
    got = reports.corpus_top_words(lines, Cleaning(min_len=3, drop_ints=True))
    assert pairs(got) == ["the=5", "and=2", "king=2", "'tis=1", "3.14=1", "[enter=1", "ghost]=1",
                          "king,=1", "not=1", "queen=1", "queen.=1"]
    assert [r.rank for r in got.orderBy("rank").collect()] == list(range(1, 12))


def test_corpus_report_patterns_only(spark, corpus):
    got = reports.corpus_top_words(read_lines(spark, corpus), Cleaning(PATTERNS, None, 3, True))
    assert pairs(got) == ["the=5", "king=3", "and=2", "queen=2", "'tis=1", "enter=1", "ghost=1", "not=1"]


def test_corpus_report_both_lists(spark, corpus, stops):
    got = reports.corpus_top_words(read_lines(spark, corpus), Cleaning(PATTERNS, stops, 3, True))
    assert pairs(got) == ["king=3", "queen=2", "'tis=1", "enter=1", "ghost=1", "not=1"]


def test_kept_token_totals(spark, corpus, stops):
    lines = read_lines(spark, corpus)
    for cleaning, total in [(Cleaning(min_len=3, drop_ints=True), 17), (Cleaning(PATTERNS, None, 3, True), 16),
                            (Cleaning(PATTERNS, stops, 3, True), 9)]:
        report = reports.CorpusReport(reports.corpus_counts(lines, cleaning))
        assert report.kept_total.first().input_words == total


def test_file_report_without_lists(spark, corpus):
    lines = read_lines(spark, corpus, with_file=True)
    got = reports.file_top_words(lines, Cleaning(), k=3, doc="file")
    assert by_label(got) == {"playone1": ["the=3", "'tis=1", "+42=1"], "playtwo2": ["be=2", "the=2", "to=2"]}


def test_file_report_both_lists(spark, corpus, stops):
    lines = read_lines(spark, corpus, with_file=True)
    got = reports.file_top_words(lines, Cleaning(PATTERNS, stops), k=3, doc="file")
    assert by_label(got) == {"playone1": ["king=2", "'tis=1", "+42=1"], "playtwo2": ["be=2", "to=2", "king=1"]}


def test_file_report_with_corpus_filters(spark, corpus):
    lines = read_lines(spark, corpus, with_file=True)
    got = reports.file_top_words(lines, Cleaning(min_len=3, drop_ints=True), k=3, doc="file")
    assert by_label(got) == {"playone1": ["the=3", "'tis=1", "3.14=1"], "playtwo2": ["the=2", "and=1", "king=1"]}


def test_files_sharing_a_label_are_ranked_together(spark, tmp_out):
    write(os.path.join(tmp_out, "a", "x-y.txt"), "w w v\n")
    write(os.path.join(tmp_out, "b", "xy.txt"), "w u\n")
    lines = read_lines(spark, [os.path.join(tmp_out, "a"), os.path.join(tmp_out, "b")], with_file=True)
    got = reports.file_top_words(lines, Cleaning(), k=10, doc="file").orderBy("rank").collect()
    assert [(r.label, r.rank, r.word, r.cnt) for r in got] == [
        ("xy", 1, "w", 2), ("xy", 2, "u", 1), ("xy", 3, "v", 1), ("xy", 4, "w", 1)]


def test_fewer_words_than_k_and_empty_input(spark):
    lines = spark.createDataFrame([("b a b",)], "line string")
    assert pairs(reports.corpus_top_words(lines, Cleaning(), k=100)) == ["b=2", "a=1"]
    empty = spark.createDataFrame([], "file string, line string")
    assert reports.corpus_top_words(empty, Cleaning()).count() == 0
    assert reports.file_top_words(empty, Cleaning(), doc="file").count() == 0


def test_top_k_cuts_inside_a_tie(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("c", 2), ("d", 1)], "word string, cnt long")
    assert pairs(top_k(counts, 2)) == ["a=2", "b=2"]


def test_group_top_k_above_the_window_limit(spark):
    rows = [("g", f"w{i:05d}", i % 7) for i in range(3000)] + [("h", "z", 5)]
    counts = spark.createDataFrame(rows, "label string, word string, cnt long")
    got = top_k(counts, 1500, by="label").collect()
    expected = sorted(rows[:3000], key=lambda r: (-r[2], r[1]))[:1500]
    g = sorted((r for r in got if r.label == "g"), key=lambda r: r["rank"])
    assert [(r.word, r.cnt) for r in g] == [(w, c) for _, w, c in expected]
    assert [(r.label, r["rank"]) for r in got if r.label == "h"] == [("h", 1)]


def test_sort_counts_numbers_the_whole_table_in_order(spark):
    rows = [(f"w{i}", (i * 37) % 101) for i in range(500)]
    counts = spark.createDataFrame(rows, "word string, cnt long").repartition(7)
    got = sort_counts(counts).collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert [(r["rank"], r.word, r.cnt) for r in got] == [(i + 1, w, c) for i, (w, c) in enumerate(expected)]


def test_merge_counts_is_64_bit(spark):
    part = spark.createDataFrame([("x", 2_000_000_000)], "word string, cnt int")
    merged = merge_counts(part, part).collect()
    assert [(r.word, r.cnt) for r in merged] == [("x", 4_000_000_000)]


def test_rollup_equals_direct_count(spark, corpus, stops):
    lines = read_lines(spark, corpus, with_file=True)
    cleaning = Cleaning(PATTERNS, stops)
    rolled = merge_counts(reports.file_counts(lines, cleaning, doc="file"))
    direct = reports.corpus_counts(lines, cleaning)
    assert sorted(rolled.collect()) == sorted(direct.collect())


def test_text_reader_line_endings_bom_and_hidden_files(spark, tmp_out):
    folder = os.path.join(tmp_out, "in")
    write(os.path.join(folder, "f.txt"), "\ufeffx\ry\r\nz\n".encode("utf-8"), binary=True)
    write(os.path.join(folder, "_h.txt"), "hidden\n")
    write(os.path.join(folder, ".d.txt"), "dot\n")
    assert sorted(r.line for r in read_lines(spark, folder).collect()) == ["x", "y", "z"]


def test_same_path_twice_keeps_duplicates(spark, corpus):
    assert read_lines(spark, [corpus, corpus]).count() == 10


def test_file_names_are_decoded(spark, tmp_out):
    folder = os.path.join(tmp_out, "names")
    write(os.path.join(folder, "a b-1.txt"), "one\n")
    write(os.path.join(folder, "p+q%.txt"), "two\n")
    names = sorted(r.file for r in read_lines(spark, folder, with_file=True).collect())
    assert names == ["a b-1.txt", "p+q%.txt"]


def test_ranking_files_round_trip_in_rank_order(spark, corpus, tmp_out):
    lines = read_lines(spark, corpus, with_file=True)
    ranking = reports.corpus_top_words(lines, Cleaning(min_len=3, drop_ints=True))
    out = os.path.join(tmp_out, "report")
    write_ranking(ranking, out)
    parts = [p for p in os.listdir(out) if p.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0]), encoding="utf-8") as fh:
        text = fh.read().splitlines()
    assert text[:3] == ["1: the, 5", "2: and, 2", "3: king, 2"]
    assert text[7] == "8: king,, 1"
    back = parse_ranking(read_ranking(spark, out)).orderBy("rank")
    assert pairs(back) == pairs(ranking)


def test_per_label_files_round_trip(spark, corpus, tmp_out):
    lines = read_lines(spark, corpus, with_file=True)
    ranking = reports.file_top_words(lines, Cleaning(), k=3, doc="file")
    out = os.path.join(tmp_out, "by_label")
    write_ranking(ranking, out, by="label")
    assert sorted(d for d in os.listdir(out) if d.startswith("label=")) == ["label=playone1", "label=playtwo2"]
    back = read_ranking(spark, out, by="label").orderBy("label", "line_no").collect()
    assert [(r.label, r.line_no, r.value) for r in back if r.label == "playtwo2"] == [
        ("playtwo2", 1, "1: be, 2"), ("playtwo2", 2, "2: the, 2"), ("playtwo2", 3, "3: to, 2")]


def test_sinks_refuse_an_existing_path(spark, corpus, tmp_out):
    ranking = reports.corpus_top_words(read_lines(spark, corpus), Cleaning())
    out = os.path.join(tmp_out, "taken")
    write(os.path.join(out, "keep.txt"), "mine\n")
    with pytest.raises(FileExistsError):
        write_ranking(ranking, out)
    with pytest.raises(FileExistsError):
        reports.frequency_report(read_lines(spark, corpus, with_file=True), out, Cleaning(), doc="file")
    assert os.listdir(out) == ["keep.txt"]


def test_frequency_report_writes_both_reports(spark, corpus, stops, tmp_out):
    lines = read_lines(spark, corpus, with_file=True)
    cleaning = Cleaning(PATTERNS, stops)
    out = os.path.join(tmp_out, "freq")
    got = reports.frequency_report(lines, out, cleaning, k=3, doc="file")
    assert sorted(os.listdir(out)) == ["by_file", "corpus"]
    corpus_rows = got.where(F.col("report") == "corpus")
    assert pairs(corpus_rows) == ["king=3", "queen=2", "'tis=1"]
    assert by_label(got.where(F.col("report") == "by_file")) == {
        "playone1": ["king=2", "'tis=1", "+42=1"], "playtwo2": ["be=2", "to=2", "king=1"]}


def test_list_files(spark, tmp_out):
    stop_path = os.path.join(tmp_out, "stop.txt")
    write(stop_path, "the\nThe\n\nthe\n you\n")
    assert sorted(r.word for r in read_stopwords(spark, stop_path).collect()) == [" you", "The", "the"]
    pat_path = os.path.join(tmp_out, "pat.txt")
    write(pat_path, "\\,\n\n\\.\n\\,\n")
    assert read_patterns(spark, pat_path) == [r"\,", r"\."]
    bad_path = os.path.join(tmp_out, "bad.txt")
    write(bad_path, "\\,\n[\n")
    with pytest.raises(InvalidPatternError):
        read_patterns(spark, bad_path)
    with pytest.raises(MissingListError):
        read_stopwords(spark, os.path.join(tmp_out, "absent.txt"))
    with pytest.raises(MissingListError):
        read_patterns(spark, os.path.join(tmp_out, "absent.txt"))
