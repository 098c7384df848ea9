"""Count archive maintenance: upsert fresh per-label counts into saved snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicount.functions.text import file_label
from lexicount.operators.counts import merge_counts


def latest_archived_state(archived: DataFrame) -> DataFrame:
    """Per file_label, the summed rows of the latest snapshot holding it
    (greatest saved_at, then greatest snapshot_id): file_label, word, cnt.
    A null file_label (corpus-level rows) is one label of its own."""
    version = F.struct("saved_at", "snapshot_id")
    latest = archived.groupBy(F.col("file_label").alias("_label")).agg(F.max(version).alias("_latest"))
    rows = archived.join(latest, F.col("file_label").eqNullSafe(F.col("_label")))
    rows = rows.where(version == F.col("_latest")).select("file_label", "word", "cnt")
    return merge_counts(rows, by="file_label")


def upsert_counts(archived: DataFrame, fresh_file_counts: DataFrame, doc: str = "file_name") -> DataFrame:
    """file_label, word, cnt, source.

    Fresh per-document counts are rolled up to their label; a label with
    fresh counts is replaced by exactly its fresh rows ('fresh'); any other
    archived label keeps its latest archived state ('archive'). The result
    is a pure function of its inputs, so rewriting it never doubles counts.
    """
    fresh = merge_counts(fresh_file_counts.withColumn("file_label", file_label(doc)), by="file_label")
    fresh_labels = fresh.select("file_label").distinct()
    kept = latest_archived_state(archived).join(fresh_labels, "file_label", "left_anti")
    return fresh.withColumn("source", F.lit("fresh")).unionByName(kept.withColumn("source", F.lit("archive")))


def as_next_snapshot(archived: DataFrame, counts: DataFrame) -> DataFrame:
    """`counts` with the snapshot_id and saved_at of the snapshot after the
    archive's newest. Both follow from the archive, so a rerun writes the same
    rows."""
    last = archived.agg(
        F.coalesce(F.max("snapshot_id"), F.lit(0)).alias("id"),
        F.coalesce(F.unix_micros(F.max("saved_at")), F.lit(0)).alias("micros"),
    ).first()
    return counts.withColumn("snapshot_id", F.lit(last["id"] + 1).cast("bigint")).withColumn(
        "saved_at", F.timestamp_micros(F.lit(last["micros"])))
