"""The file catalog: decoded base names, hidden flags and report labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicount.functions.text import decode_base_name, file_label, is_hidden_name


def file_catalog(text_files: DataFrame) -> DataFrame:
    """One row per listed file: file_id, file_name, hidden, label, plus its
    uri, collection and lang as listed.

    file_name is the uri's base name, percent-decoded as UTF-8 with '+' kept.
    Equal names in different folders stay separate rows here; reports that
    group by file_name merge them into one document.
    """
    name = decode_base_name("uri")
    return text_files.select(
        "file_id",
        name.alias("file_name"),
        is_hidden_name(name).alias("hidden"),
        file_label(name).alias("label"),
        "uri",
        "collection",
        "lang",
    )


def file_names_and_labels(text_files: DataFrame) -> DataFrame:
    """file_id, file_name, hidden, label for every listed file."""
    return file_catalog(text_files).select("file_id", "file_name", "hidden", "label")


def visible_files(text_files: DataFrame) -> DataFrame:
    """Catalog rows of files a directory scan reads (names not hidden)."""
    return file_catalog(text_files).where(~F.col("hidden")).drop("hidden")


def label_collisions(text_files: DataFrame) -> DataFrame:
    """Labels shared by two or more distinct visible file names.

    label, n_names (distinct names), n_files (distinct file ids) and names
    (sorted ascending). The per-file report ranks such files together.
    """
    vis = visible_files(text_files)
    return (
        vis.groupBy("label")
        .agg(
            F.count_distinct("file_name").alias("n_names"),
            F.count_distinct("file_id").alias("n_files"),
            F.array_sort(F.collect_set("file_name")).alias("names"),
        )
        .where(F.col("n_names") >= 2)
    )
