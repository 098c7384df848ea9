"""Corpus lines: from stored line rows (or text files) to physical lines.

A stored row can hold several physical lines joined by CRLF, CR or LF. The
corpus keeps rows of committed load batches and visible files, one copy per
(file_id, line_no): the latest arrival, then the largest batch id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicount.functions.text import decode_base_name, is_hidden_name, physical_lines
from lexicount.runtime import broadcast_if_small, estimated_bytes, small_side, staged
from lexicount.sources.files import file_catalog, visible_files

# What Spark reads of a file in one task, by default.
SPLIT_BYTES = 128 * 1024 * 1024


def committed_batches(load_batches: DataFrame) -> DataFrame:
    """batch_id of every batch whose status is 'committed' in any letter case."""
    return load_batches.where(F.lower("status") == "committed").select("batch_id")


def split_physical(rows: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per physical line of each stored row, with its 1-based piece.

    Null text gives no row; empty pieces are kept.
    """
    others = [c for c in rows.columns if c != line_col]
    return rows.select(
        *others,
        F.posexplode(physical_lines(line_col)).alias("piece", line_col),
    ).withColumn("piece", (F.col("piece") + 1).cast("bigint"))


def _located(text_lines: DataFrame) -> DataFrame:
    """Stored rows with their place in the table's files, which tells even
    exact repeats apart."""
    return text_lines.select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )


def superseded_rows(text_lines: DataFrame, text_files: DataFrame, load_batches: DataFrame) -> DataFrame:
    """Places (_file, _row) of the committed rows of visible files that
    another copy of the same (file_id, line_no) replaces.

    Only keys and times are read and shuffled, never the text, and only keys
    stored several times are sorted. The places are staged, since every reader
    of the corpus joins them. text_lines must be read from Parquet files.
    """
    files = broadcast_if_small(visible_files(text_files).select("file_id"))
    batches = broadcast_if_small(committed_batches(load_batches))
    rows = (
        _located(text_lines).drop("line", "written_at")
        .join(batches, "batch_id", "left_semi")
        .join(files, "file_id", "left_semi")
    )
    repeated = rows.groupBy("file_id", "line_no").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    latest = Window.partitionBy("file_id", "line_no").orderBy(
        F.col("arrived_at").desc(), F.col("batch_id").desc(), "_file", "_row"
    )
    copies = rows.join(repeated, ["file_id", "line_no"]).withColumn("_copy", F.row_number().over(latest))
    return staged(copies.where("_copy > 1").select("_file", "_row"), "superseded-rows")


def _spread(rows: DataFrame, table: DataFrame) -> DataFrame:
    """Deal the rows of a table with fewer scan splits than cores over all
    cores; rows of larger tables stay where they are read."""
    size, cores = estimated_bytes(table), table.sparkSession.sparkContext.defaultParallelism
    few = size is not None and size < cores * SPLIT_BYTES
    return rows.repartition(cores, "file_id", "line_no") if few else rows


def kept_rows(text_lines: DataFrame, text_files: DataFrame, load_batches: DataFrame,
              superseded: DataFrame) -> DataFrame:
    """Stored rows that form the corpus, one per (file_id, line_no).

    Columns: file_id, file_name, line_no, line, batch_id, written_at,
    arrived_at. `superseded` comes from superseded_rows. While it is small
    enough to broadcast, no text is shuffled to choose copies.
    """
    files = broadcast_if_small(visible_files(text_files).select("file_id", "file_name"))
    batches = broadcast_if_small(committed_batches(load_batches))
    rows = (
        _located(text_lines)
        .join(batches, "batch_id", "left_semi")
        .join(files, "file_id")
        .join(small_side(superseded), ["_file", "_row"], "left_anti")
        .drop("_file", "_row")
    )
    return _spread(rows, text_lines)


def corpus_lines(
    text_lines: DataFrame,
    text_files: DataFrame,
    load_batches: DataFrame,
    superseded: DataFrame,
    with_times: bool = False,
) -> DataFrame:
    """The corpus: file_id, file_name, line_no, piece, line.

    with_times adds the kept row's batch_id, written_at and arrived_at.
    """
    rows = kept_rows(text_lines, text_files, load_batches, superseded)
    extra = ["batch_id", "written_at", "arrived_at"] if with_times else []
    return split_physical(rows.select("file_id", "file_name", "line_no", "line", *extra))


def ingest_quarantine(text_lines: DataFrame, text_files: DataFrame, load_batches: DataFrame,
                      superseded: DataFrame) -> DataFrame:
    """Stored rows left out of the corpus, with the reason.

    Reasons, first match wins: 'unknown file', 'hidden name', 'unknown batch',
    'failed', 'running', 'not committed' (any other status), 'superseded copy'
    (a corpus row of the same key with a later arrival or larger batch id is
    kept instead, or an exact repeat of the kept row).
    """
    cat = broadcast_if_small(file_catalog(text_files).select("file_id", "hidden"))
    status = broadcast_if_small(
        load_batches.select("batch_id", F.lower("status").alias("_status"))
    )
    replaced = small_side(superseded.withColumn("_replaced", F.lit(True)))
    tagged = (
        _located(text_lines).join(cat, "file_id", "left").join(status, "batch_id", "left")
        .join(replaced, ["_file", "_row"], "left")
    )
    reason = (
        F.when(F.col("hidden").isNull(), F.lit("unknown file"))
        .when(F.col("hidden"), F.lit("hidden name"))
        .when(F.col("_status").isNull(), F.lit("unknown batch"))
        .when(F.col("_status") == "failed", F.lit("failed"))
        .when(F.col("_status") == "running", F.lit("running"))
        .when(F.col("_status") != "committed", F.lit("not committed"))
        .when(F.col("_replaced"), F.lit("superseded copy"))
    )
    cols = ["file_id", "line_no", "batch_id", "line", "written_at", "arrived_at", "reason"]
    return tagged.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(cols)


def scanned_lines(text_lines: DataFrame, text_files: DataFrame) -> DataFrame:
    """Raw directory scan: every stored row of a visible file, repeats and
    retries included, split into physical lines. Columns: file_name, line,
    plus uri for path filters.
    """
    files = broadcast_if_small(visible_files(text_files).select("file_id", "file_name", "uri"))
    rows = text_lines.join(files, "file_id").select("file_name", "uri", "line")
    return split_physical(rows).drop("piece")


def under_path(uri_col: str, prefix: str):
    """True for URIs of files below `prefix` (compared after the 'file://' scheme)."""
    return F.regexp_replace(F.col(uri_col), F.lit("^file://"), F.lit("")).startswith(prefix)


def union_of_paths(lines: DataFrame, prefixes: Sequence[str]) -> DataFrame:
    """Lines of each input path, concatenated with duplicates kept (UNION ALL).

    One scan serves all paths: a line comes once for each path that holds it."""
    times = sum((under_path("uri", p).cast("int") for p in prefixes), F.lit(0))
    held = lines.withColumn("_times", times).where("_times > 0")
    return held.withColumn("_times", F.explode(F.sequence(F.lit(1), F.col("_times")))).drop("_times")


def lines_per_file(lines: DataFrame) -> DataFrame:
    """file_name, n_lines."""
    return lines.groupBy("file_name").agg(F.count("*").alias("n_lines"))


def read_lines(
    spark: SparkSession, paths: str | Sequence[str], with_file: bool = False, recursive: bool = False
) -> DataFrame:
    """Read text files, one row per line (LF, CR and CRLF end a line).

    Several paths are read as one input with duplicates kept. Names starting
    with '_' or '.' are skipped, a byte-order mark at the start of a file is
    dropped and '.gz' files are decompressed by the reader. with_file adds
    the file's decoded base name as `file`; recursive also reads the files
    of every sub-folder.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    reader = spark.read.option("recursiveFileLookup", "true") if recursive else spark.read
    df = reader.text(paths)
    if with_file:
        df = df.select(decode_base_name(F.col("_metadata.file_path")).alias("file"), F.col("value").alias("line"))
        return df.where(~is_hidden_name("file"))
    return df.select(F.col("value").alias("line"))
