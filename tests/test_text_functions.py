"""Column functions and token operators on small hand-made rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lexicount.functions.text import (
    decode_base_name,
    file_label,
    format_rank_line,
    is_hidden_name,
    lowercase,
    physical_lines,
    regex_compiles,
    scrub,
)
from lexicount.operators.tokens import Cleaning, clean_tokens, drop_integers, drop_short, tokenize


def one_col(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def column_values(df, name):
    return [r[name] for r in df.collect()]


def test_lowercase_is_unicode_and_locale_free(spark):
    df = one_col(spark, ["ÄÉÑß", "ΣΟΦΟΣ ΣΟΦΟΣ", "İzmir"])
    got = column_values(df.select(lowercase("v").alias("v")), "v")
    assert got == ["äéñß", "σοφος σοφος", "i̇zmir"]


def test_tokenize_splits_on_five_ascii_delimiters_only(spark):
    df = one_col(spark, ["a\x0bb c\xa0d\te\x0cf", "x y  z\r\nw"], "line")
    got = column_values(tokenize(df), "word")
    assert got == ["a\x0bb", "c\xa0d", "e", "f", "x y", "z", "w"]


def test_tokenize_null_empty_and_blank_give_nothing(spark):
    df = one_col(spark, [None, "", "   ", "\t\r\n\x0c"], "line")
    assert tokenize(df).count() == 0


def test_tokenize_with_positions(spark):
    df = one_col(spark, ["one  two three"], "line")
    got = [(r.pos, r.word) for r in tokenize(df, with_pos=True).collect()]
    assert got == [(1, "one"), (2, "two"), (3, "three")]


def test_min_length_counts_code_points(spark):
    df = one_col(spark, ["me", "me,", "😀a", "abc"], "word")
    assert column_values(drop_short(df, 3), "word") == ["me,", "abc"]


def test_integer_filter(spark):
    dropped = ["123", "+42", "-", "", "+", "007"]
    kept = ["3.14", "1,000", "---", "١٢٣", "123 ", "12a", "--1", "1+"]
    df = one_col(spark, dropped + kept, "word")
    assert column_values(drop_integers(df), "word") == kept


def test_scrub_patterns_run_in_list_order(spark):
    df = one_col(spark, ["king's "])
    forward = column_values(df.select(scrub("v", ["'s", "'"]).alias("v")), "v")
    backward = column_values(df.select(scrub("v", ["'", "'s"]).alias("v")), "v")
    assert forward == ["king  "]
    assert backward == ["king s "]


def test_scrub_patterns_are_regexes_not_literals(spark):
    df = one_col(spark, ["a.b c"])
    assert column_values(df.select(scrub("v", ["."]).alias("v")), "v") == ["     "]


def test_file_label(spark):
    df = one_col(spark, ["a-b.txt", "ab.txt", "abc", "play-one-1.txt", "ab"])
    assert column_values(df.select(file_label("v").alias("v")), "v") == ["ab", "ab", "abc", "playone1", "ab"]


def test_decode_base_name_keeps_plus(spark):
    df = one_col(spark, ["file:///c/d/a%20b-1.txt", "file:///c/p+q%25.txt", "file:///c/caf%C3%A9.txt",
                         "file:///c/bad%zz.txt"])
    got = column_values(df.select(decode_base_name("v").alias("v")), "v")
    assert got == ["a b-1.txt", "p+q%.txt", "café.txt", "bad%zz.txt"]


def test_hidden_names(spark):
    df = one_col(spark, ["_h.txt", ".d.txt", "a_b.txt", "x.txt"])
    assert column_values(df.select(is_hidden_name("v").alias("v")), "v") == [True, True, False, False]


def test_physical_lines(spark):
    df = one_col(spark, ["﻿x\ry\r\nz\n", "a\n\nb", "", None, "solo"])
    got = column_values(df.select(physical_lines("v").alias("v")), "v")
    assert got == [["x", "y", "z"], ["a", "", "b"], [""], None, ["solo"]]


def test_rank_line_format_does_not_escape(spark):
    df = spark.createDataFrame([(41, "you,", 1663)], "rank long, word string, cnt long")
    got = column_values(df.select(format_rank_line("rank", "word", "cnt").alias("v")), "v")
    assert got == ["41: you,, 1663"]


def test_regex_compiles(spark):
    df = one_col(spark, ["[", r"\p{Punct}", "'s", "(a"])
    assert column_values(df.select(regex_compiles("v").alias("v")), "v") == [False, True, True, False]


def test_clean_tokens_order_is_lower_scrub_split_filter(spark):
    lines = one_col(spark, ["Pi is 3.14 AND c#sharp"], "line")
    stops = spark.createDataFrame([("and",)], "word string")
    cleaning = Cleaning(patterns=(r"\.",), stopwords=stops, min_len=3, drop_ints=True)
    assert column_values(clean_tokens(lines, cleaning), "word") == ["c#sharp"]


@pytest.mark.parametrize("stop", ["To", " to", "to "])
def test_stop_words_are_exact_strings(spark, stop):
    lines = one_col(spark, ["to be"], "line")
    stops = spark.createDataFrame([(stop,)], "word string")
    assert sorted(column_values(clean_tokens(lines, Cleaning(stopwords=stops)), "word")) == ["be", "to"]


def test_empty_input_gives_no_tokens(spark):
    lines = spark.createDataFrame([], "line string")
    assert clean_tokens(lines, Cleaning()).count() == 0
    assert clean_tokens(lines, Cleaning()).columns == ["word"]


def test_lowercase_then_length(spark):
    df = one_col(spark, ["ÅB"], "line")
    out = clean_tokens(df, Cleaning(min_len=2)).select(F.length("word").alias("n"))
    assert column_values(out, "n") == [2]
