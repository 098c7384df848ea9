"""Incremental corpus word counts, applied load batch by load batch.

State lives in one folder:

    steps/<n>-<attempt>/lines        lines this step made current
    steps/<n>-<attempt>/superseded   earlier current lines it replaced
    steps/<n>-<attempt>/delta        the change in word counts that each of its
                                     batches made
    steps/<n>-<attempt>/counts       the full count table after the step,
                                     written every SNAPSHOT_EVERY steps
    log/<n>-<attempt>                batch ids the step applied (the commit)

A step's outputs are written first and its log entry last, each moved into
place by one rename; a stop at any point leaves either a committed step or
files no log entry points to, which later runs ignore. Resuming reads the
log, skips applied batches and continues from the last committed counts,
so no batch is lost or counted twice. The current counts are the newest
snapshot plus the deltas of the steps after it, so a step writes only as
much as its batches change and reading stays bounded by SNAPSHOT_EVERY.

Each batch adds the tokens of lines that become current and subtracts the
tokens of the lines they replace (an earlier copy of the same (file_id,
line_no) with an older arrival), so the counts always equal a count over
the current corpus. A step can apply many batches at once: it works out in one
pass what each of them changes, as if they came one by one, so the counts after
every single batch can be read.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicount.operators.counts import count_words, merge_counts
from lexicount.operators.tokens import Cleaning, clean_tokens
from lexicount.runtime import broadcast_if_small, list_names, make_dirs, path_exists, rename_path, staged
from lexicount.sources.files import visible_files
from lexicount.sources.lines import committed_batches, split_physical

KEY = ["file_id", "line_no"]
VERSION = ["batch_id", "arrived_at"]

# Every this many steps a step also writes the full count table.
SNAPSHOT_EVERY = 16

# Batches that wait are applied in about this many steps. Each step looks up the
# lines of earlier ones, so their number must not grow with that of the batches.
BACKLOG_STEPS = 8


@dataclass
class IncrementalState:
    spark: SparkSession
    path: str

    def committed_steps(self) -> list[tuple[int, str]]:
        steps = []
        for name in list_names(self.spark, f"{self.path}/log"):
            if name.startswith((".", "_")):
                continue
            n, _, attempt = name.partition("-")
            steps.append((int(n), attempt))
        return sorted(steps)

    def step_dir(self, n: int, attempt: str) -> str:
        return f"{self.path}/steps/{n}-{attempt}"

    def applied_batches(self) -> set[int]:
        steps = self.committed_steps()
        if not steps:
            return set()
        logs = self.spark.read.parquet(*[f"{self.path}/log/{n}-{a}" for n, a in steps])
        return {r.batch_id for r in logs.select("batch_id").distinct().collect()}

    def counts_after(self, batch_id: int) -> DataFrame:
        """word, cnt as they were once this batch had been applied."""
        steps = self.committed_steps()
        for i, (n, a) in enumerate(steps):
            if self.spark.read.parquet(f"{self.path}/log/{n}-{a}").where(F.col("batch_id") == batch_id).count():
                delta = self.spark.read.parquet(f"{self.step_dir(n, a)}/delta").where(F.col("batch_id") <= batch_id)
                return merge_counts(self.counts(steps[:i]), delta).where(F.col("cnt") != 0)
        raise ValueError(f"batch {batch_id} has not been applied")

    def counts(self, steps: list[tuple[int, str]] | None = None) -> DataFrame:
        """word, cnt after the last committed step (or the last of `steps`, the
        first ones committed): the newest snapshot plus the deltas of the steps
        after it."""
        steps = self.committed_steps() if steps is None else steps
        empty = self.spark.createDataFrame([], "word string, cnt bigint")
        if not steps:
            return empty
        base, start = empty, 0
        for i in range(len(steps) - 1, -1, -1):
            snapshot = f"{self.step_dir(*steps[i])}/counts"
            if path_exists(self.spark, snapshot):
                base, start = self.spark.read.parquet(snapshot), i + 1
                break
        later = [self.spark.read.parquet(f"{self.step_dir(n, a)}/delta") for n, a in steps[start:]]
        if not later:
            return base
        return merge_counts(base, *later).where(F.col("cnt") != 0)

    def current_lines(self) -> DataFrame | None:
        steps = self.committed_steps()
        if not steps:
            return None
        dirs = [self.step_dir(n, a) for n, a in steps]
        lines = self.spark.read.parquet(*[f"{d}/lines" for d in dirs])
        gone = self.spark.read.parquet(*[f"{d}/superseded" for d in dirs])
        return lines.join(gone, KEY + VERSION, "left_anti")


def batch_rows(text_lines: DataFrame, text_files: DataFrame, batch_ids: list[int]) -> DataFrame:
    """Rows of the given batches for visible files, one per key and batch (the
    latest arrival)."""
    files = broadcast_if_small(visible_files(text_files).select("file_id", "file_name"))
    batches = F.broadcast(text_lines.sparkSession.createDataFrame([(b,) for b in batch_ids], "batch_id bigint"))
    asked = text_lines.where(F.col("batch_id").between(min(batch_ids), max(batch_ids)))
    rows = asked.join(batches, "batch_id", "left_semi").join(files, "file_id")
    latest = Window.partitionBy(*KEY, "batch_id").orderBy(F.col("arrived_at").desc())
    return (
        rows.repartition(*KEY)
        .withColumn("_n", F.row_number().over(latest))
        .where("_n = 1")
        .select("file_id", "file_name", "line_no", "line", "batch_id", "arrived_at")
    )


def _succession(new: DataFrame, prev: DataFrame | None) -> DataFrame:
    """The rows that are or become current while batches are applied in order of
    their ids, with `old` (current before) and `until` (the batch that replaces
    the row, if one does)."""
    rows = new.withColumn("old", F.lit(False))
    if prev is not None:
        rows = rows.unionByName(prev.withColumn("old", F.lit(True)))
    turns = Window.partitionBy(*KEY).orderBy(F.col("old").desc(), "batch_id")
    version = F.struct("arrived_at", "batch_id")
    best = F.max(version).over(turns.rowsBetween(Window.unboundedPreceding, -1))
    current = rows.withColumn("_best", best).where(F.col("_best").isNull() | (version > F.col("_best"))).drop("_best")
    return current.withColumn("until", F.lead("batch_id").over(turns))


def _changes(rows: DataFrame, batch: str, sign: int, cleaning: Cleaning) -> DataFrame:
    """batch_id, word, cnt: the tokens of rows, counted for the batch in column
    `batch` and multiplied by sign."""
    lines = split_physical(rows.select(F.col(batch).alias("batch_id"), "line"))
    return count_words(clean_tokens(lines, cleaning), by="batch_id").withColumn("cnt", sign * F.col("cnt"))


def apply_step(state: IncrementalState, text_lines: DataFrame, text_files: DataFrame,
               batch_ids: list[int], cleaning: Cleaning) -> None:
    """Apply a set of newly committed batches as one step."""
    spark = state.spark
    steps = state.committed_steps()
    n = steps[-1][0] + 1 if steps else 1
    attempt = uuid.uuid4().hex[:12]
    new = staged(batch_rows(text_lines, text_files, batch_ids), "batch-rows")
    prev = state.current_lines()
    if prev is not None:
        prev = prev.join(broadcast_if_small(new.select(*KEY).distinct()), KEY, "left_semi")
    rows = staged(_succession(new, prev), "line-succession")
    added, replaced = rows.where("not old"), rows.where("until is not null")
    delta = merge_counts(_changes(added, "batch_id", 1, cleaning), _changes(replaced, "until", -1, cleaning), by="batch_id")
    delta = delta.where(F.col("cnt") != 0)
    winners = added.where("until is null").drop("old", "until")
    gone = replaced.where("old").select(*KEY, *VERSION)

    step = state.step_dir(n, attempt)
    staging = f"{state.path}/steps/.{n}-{attempt}.staging"
    winners.write.parquet(f"{staging}/lines")
    gone.write.parquet(f"{staging}/superseded")
    delta.write.parquet(f"{staging}/delta")
    if n % SNAPSHOT_EVERY == 0:
        merge_counts(state.counts(), spark.read.parquet(f"{staging}/delta")).where(
            F.col("cnt") != 0).write.parquet(f"{staging}/counts")
    rename_path(spark, staging, step)

    log_staging = f"{state.path}/log/.{n}-{attempt}.staging"
    spark.createDataFrame([(b,) for b in batch_ids], "batch_id bigint").coalesce(1).write.parquet(log_staging)
    rename_path(spark, log_staging, f"{state.path}/log/{n}-{attempt}")


def pending_committed(state: IncrementalState, load_batches: DataFrame) -> list[int]:
    """Committed batches not applied yet, in batch_id order."""
    done = state.applied_batches()
    ids = [r.batch_id for r in committed_batches(load_batches).orderBy("batch_id").collect()]
    return [b for b in ids if b not in done]


def update_counts(spark: SparkSession, state_path: str, text_lines: DataFrame, text_files: DataFrame,
                  load_batches: DataFrame, cleaning: Cleaning, batches_per_step: int | None = None,
                  max_steps: int | None = None) -> DataFrame:
    """Apply every committed, not yet applied batch in batch_id order,
    batches_per_step at a time (by default in up to BACKLOG_STEPS steps), and
    return the counts (word, cnt).

    max_steps stops early (as an interrupted run would); calling again
    resumes from the last committed step.
    """
    make_dirs(spark, f"{state_path}/log")
    state = IncrementalState(spark, state_path)
    todo = pending_committed(state, load_batches)
    batches_per_step = batches_per_step or max(1, math.ceil(len(todo) / BACKLOG_STEPS))
    groups = [todo[i:i + batches_per_step] for i in range(0, len(todo), batches_per_step)]
    for i, group in enumerate(groups):
        if max_steps is not None and i >= max_steps:
            break
        apply_step(state, text_lines, text_files, group, cleaning)
    return state.counts()
