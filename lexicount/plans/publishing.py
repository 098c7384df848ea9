"""Published per-label reports that are brought up to date file by file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicount.runtime import remove_path, staged
from lexicount.sources.sinks import format_ranking, write_ranking

ROWS = ("rank", "word", "cnt")


def changed_reports(old: DataFrame, new: DataFrame) -> DataFrame:
    """label, change, n_entered, n_left for each label whose ranked rows differ
    between two per-label rankings (label, rank, word, cnt).

    change: 'new', 'removed' or 'changed'; n_entered and n_left: distinct words
    that only the new or only the old ranking has.
    """
    sides = old.select("label", *ROWS, F.lit(1).alias("side")).unionByName(new.select("label", *ROWS, F.lit(2).alias("side")))
    reports = sides.groupBy("label").agg(*[
        F.array_sort(F.collect_list(F.when(F.col("side") == side, F.struct(*ROWS)))).alias(name) for side, name in ((1, "was"), (2, "now"))])
    words = {n: F.array_distinct(F.col(n).getField("word")) for n in ("was", "now")}
    change = F.when(F.size("was") == 0, "new").when(F.size("now") == 0, "removed").otherwise("changed")
    return reports.where("was != now").select(
        "label", change.alias("change"), F.size(F.array_except(words["now"], words["was"])).cast("bigint").alias("n_entered"),
        F.size(F.array_except(words["was"], words["now"])).cast("bigint").alias("n_left"))


class PublishedReports:
    """One ranked text file per label below a new folder, which this object
    writes and later updates."""

    def __init__(self, ranking: DataFrame, path: str) -> None:
        self.ranking, self.path = staged(ranking.select("label", *ROWS), "published-ranking"), path
        write_ranking(self.ranking, path, by="label")

    def refresh(self, ranking: DataFrame, labels: DataFrame) -> DataFrame:
        """Publish a new `ranking` of the given `labels` (label) and return what
        changed (see changed_reports).

        Files of changed and new labels are written anew, each replacing the
        label's old one; files of labels that are no longer ranked are removed;
        no other file is touched. Labels outside `labels` keep their reports.
        """
        old = self.ranking.join(labels, "label", "left_semi")
        new = staged(ranking.select("label", *ROWS), "new-ranking")
        changes = staged(changed_reports(old, new), "report-changes")
        fresh = new.join(changes, "label", "left_semi")
        lines = format_ranking(fresh, "label").repartition("label").sortWithinPartitions("label", "rank").select("label", "value")
        lines.write.partitionBy("label").option("partitionOverwriteMode", "dynamic").mode("overwrite").text(self.path)
        spark = ranking.sparkSession
        files = spark.read.schema("value string, label string").text(self.path).select("label", "_metadata.file_path")
        gone = files.join(changes.where("change = 'removed'"), "label", "left_semi").select("file_path").distinct()
        for row in gone.toLocalIterator():
            remove_path(spark, row["file_path"].rpartition("/")[0])
        self.ranking = staged(self.ranking.join(changes, "label", "left_anti").unionByName(fresh), "published-ranking")
        return changes
