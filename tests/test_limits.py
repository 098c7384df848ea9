"""Inputs of any size and shape: long pattern lists, long chains of links, all
words in document vectors, and stray characters in lists and names."""

from __future__ import annotations

from pyspark.sql import functions as F

from lexicount.functions.text import decode_base_name, scrub
from lexicount.operators.components import connected_components
from lexicount.operators.similarity import document_groups
from lexicount.operators.topics import clusters, topic_model
from lexicount.sources.lists import read_patterns


def test_more_than_ten_thousand_patterns(spark):
    patterns = [f"<{i}>" for i in range(10_050)] + ["x +y"]
    lines = spark.createDataFrame([("a<3>b<10049>c x<7>y",)], "line string")
    assert lines.select(scrub("line", patterns)).first()[0] == "a b c  "


def test_pattern_files_end_lines_only_at_line_breaks(spark, tmp_out):
    with open(f"{tmp_out}/list.txt", "wb") as file:
        file.write("a b\r\nc\x0cd\re\n".encode())
    assert read_patterns(spark, f"{tmp_out}/list.txt") == ["a b", "c\x0cd", "e"]


def test_stray_percent_signs_keep_other_escapes(spark):
    names = spark.createDataFrame([("file:///d/x%20y%zz.txt",), ("file:///d/100%",), ("file:///d/a+b%2B",)], "uri string")
    assert [r[0] for r in names.select(decode_base_name("uri")).collect()] == ["x y%zz.txt", "100%", "a+b+"]


def test_components_of_a_long_chain_and_of_nothing(spark):
    chain = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    links = chain.unionByName(spark.createDataFrame([(900, 901), (950, 950), (901, 902)], "a long, b long"))
    found = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(301)}, 900: 900, 901: 900, 902: 900}
    assert connected_components(links.limit(0)).count() == 0


def test_documents_without_links_are_groups_of_their_own(spark):
    nodes = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "doc string")
    links = spark.createDataFrame([("c", "b"), ("c", "d")], "doc string, cand string")
    rows = document_groups(nodes, links).collect()
    assert {tuple(r) for r in rows} == {("a", "a", 1), ("b", "b", 3), ("c", "b", 3), ("d", "b", 3)}


def test_every_document_has_topics_and_a_cluster(spark):
    # 3,000 documents with a word each that no other document has
    counts = spark.range(3000).select(
        F.concat(F.lit("doc"), "id").alias("file_name"), F.concat(F.lit("word"), "id").alias("word"), F.lit(2).alias("cnt"))
    mix, words, _ = topic_model(counts, k=2, max_iter=2)
    assert mix.select("file_name").distinct().count() == 3000
    assert words.count() == 20
    assigned, _ = clusters(counts, k=2, max_iter=2)
    assert assigned.count() == 3000
