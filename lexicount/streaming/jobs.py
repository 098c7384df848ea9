"""Structured Streaming jobs over arriving line rows.

Every job takes a streaming DataFrame of stored line rows plus the static
tables it needs, and starts a query writing to `out` with its progress in
`checkpoint`. Restarting with the same checkpoint resumes after the last
committed micro-batch; the epoch-partitioned sinks make a replayed batch
overwrite itself, so results are exactly once. Each job has a reader that
returns its current result as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lexicount.operators.counts import count_words, merge_counts
from lexicount.operators.ranking import rank_order, top_k
from lexicount.operators.tokens import Cleaning, clean_tokens
from lexicount.runtime import session_settings
from lexicount.sources.lines import split_physical
from lexicount.streaming import sinks
from lexicount.streaming.lines import (
    CLOCK_SKEW_S,
    DEDUP_DELAY,
    LATE_AFTER_S,
    first_arrivals,
    known_rows,
    lag_seconds,
    late,
    on_time,
    stream_lines,
)

# Parts of the line table, and line numbers of a file that one task writes to it
# in a trigger.
FILE_GROUPS, LINES_PER_TASK = 32, 1_000_000

# State lies on local disk, so it may outgrow memory, and a trigger saves only
# what it changed.
STATE_STORE = "spark.sql.streaming.stateStore"
STATE_SETTINGS = {
    f"{STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}
PARTITIONS = "spark.sql.shuffle.partitions"


def _state_settings(spark: SparkSession) -> dict[str, str]:
    """Settings for a stream to start with; it keeps them. Every trigger opens and
    saves each partition of the state, however few rows it has, so there is at
    most one per core. A session that names a state store of its own keeps it."""
    partitions = min(int(spark.conf.get(PARTITIONS)), spark.sparkContext.defaultParallelism)
    own_store = spark.conf.get(f"{STATE_STORE}.providerClass", None)
    return {PARTITIONS: str(partitions)} | ({} if own_store else STATE_SETTINGS)


def _begin(spark: SparkSession, writer: DataStreamWriter, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    with session_settings(spark, _state_settings(spark)):
        return writer.start()


def _start(df: DataFrame, checkpoint: str, mode: str, batch_fn, available_now: bool = True) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(batch_fn)
    return _begin(df.sparkSession, writer, available_now)


# -- line table -------------------------------------------------------------

def ingest_lines(stream: DataFrame, text_files: DataFrame, out: str, checkpoint: str,
                 available_now: bool = True, delay: str | None = DEDUP_DELAY) -> StreamingQuery:
    """Append first-arrival physical lines to a Parquet line table at `out`,
    partitioned by file_group (file_id modulo FILE_GROUPS). The file sink's
    commit log makes appends exactly once across restarts.

    A trigger adds few files to the table, however many documents it has lines
    of: the lines of a group gather in one task per LINES_PER_TASK line numbers."""
    group = F.pmod("file_id", F.lit(FILE_GROUPS)).cast("int")
    lines = stream_lines(stream, text_files, delay).select(
        "file_id", "file_name", "line_no", "piece", "line", "batch_id", group.alias("file_group")
    ).repartition("file_group", F.floor(F.col("line_no") / LINES_PER_TASK))
    writer = (
        lines.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", out)
        .partitionBy("file_group")
        .outputMode("append")
    )
    return _begin(stream.sparkSession, writer, available_now)


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    t = spark.read.parquet(out)
    return t.select("file_id", "file_name", "line_no", "piece", "line", "batch_id")


# -- running counts ---------------------------------------------------------

def _keys(by: str | None) -> list[str]:
    return ([by] if by else []) + ["word"]


def word_counts(stream: DataFrame, text_files: DataFrame, cleaning: Cleaning, out: str, checkpoint: str,
                by: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Running word counts ([by,] word, cnt). Each trigger adds the counts of
    its own new lines as an epoch of `out`; read_counts sums them up, so a
    trigger's work follows its lines and not the counts so far."""
    toks = clean_tokens(stream_lines(stream, text_files), cleaning).select(*_keys(by))
    return _start(toks, checkpoint, "append", sinks.epoch_writer(out, lambda batch: count_words(batch, by=by)), available_now)


def read_counts(spark: SparkSession, out: str, by: str | None = None) -> DataFrame:
    return merge_counts(sinks.read_epochs(spark, out), by=by).select(*_keys(by), "cnt")


# -- new words --------------------------------------------------------------

def _first_use(rows: DataFrame, occurrences: Column) -> DataFrame:
    """Per word: the earliest written_at with its file_id and line_no (ties to
    the smallest), as first_written, and n_occurrences."""
    first = F.min(F.struct("written_at", "file_id", "line_no")).alias("first")
    return rows.groupBy("word").agg(first, occurrences.alias("n_occurrences")).select(
        "word", F.col("first.written_at").alias("first_written"), F.col("first.file_id").alias("file_id"),
        F.col("first.line_no").alias("line_no"), "n_occurrences",
    )


def new_words(stream: DataFrame, text_files: DataFrame, cleaning: Cleaning, out: str, checkpoint: str,
              available_now: bool = True) -> StreamingQuery:
    """Per word: first_written (earliest written_at), the file_id and
    line_no of that occurrence (ties to the smallest), n_occurrences. Each
    trigger adds what its own new lines hold as an epoch of `out`;
    read_new_words puts the epochs together."""
    toks = clean_tokens(stream_lines(stream, text_files), cleaning).select("word", "written_at", "file_id", "line_no")
    return _start(toks, checkpoint, "append",
                  sinks.epoch_writer(out, lambda batch: _first_use(batch, F.count(F.lit(1)))), available_now)


def read_new_words(spark: SparkSession, out: str) -> DataFrame:
    found = sinks.read_epochs(spark, out).withColumnRenamed("first_written", "written_at")
    return _first_use(found, F.sum("n_occurrences"))


# -- live corpus report -----------------------------------------------------

def _numbered(df: DataFrame) -> DataFrame:
    w = Window.orderBy(*rank_order())
    return df.select(F.row_number().over(w).cast("bigint").alias("rank"), "word", "cnt")


def top_words_refresh(stream: DataFrame, text_files: DataFrame, cleaning: Cleaning, out: str, checkpoint: str,
                      k: int = 100, available_now: bool = True) -> StreamingQuery:
    """Keep the top-k report current: after each trigger the k most frequent
    words so far take the place of the report at `out`, in one step.

    Every word's count so far lies with the stream's progress, in
    `checkpoint`: each trigger adds its own counts to those of the one before."""
    toks = clean_tokens(stream_lines(stream, text_files), cleaning).select("word")
    add = sinks.running_table(f"{checkpoint}/totals", "word string, cnt bigint", merge_counts)

    def refresh(batch: DataFrame, epoch_id: int) -> None:
        totals = add(count_words(batch), epoch_id)
        sinks.replace_report(_numbered(totals.orderBy(*rank_order()).limit(k)), out)

    return _start(toks, checkpoint, "append", refresh, available_now)


def read_top_words(spark: SparkSession, out: str) -> DataFrame:
    """The report as of the last trigger."""
    return sinks.read_report(spark, out).select("rank", "word", "cnt")


# -- windowed top words -----------------------------------------------------

def windowed_top_words(stream: DataFrame, text_files: DataFrame, cleaning: Cleaning, out: str, checkpoint: str,
                       k: int = 10, window: str = "1 hour", late_after_s: int = LATE_AFTER_S,
                       clock_skew_s: int = CLOCK_SKEW_S, available_now: bool = True) -> StreamingQuery:
    """The k most frequent words of each tumbling window of writing time. Each
    window is written once, when no row can change it any more.

    Rows that arrive more than late_after_s after being written are ignored, so
    a window is final once the stream has reached late_after_s past its end.
    The stream has to deliver rows in order of arrival, up to what one trigger
    holds; clock_skew_s is how far written_at may lie ahead of arrived_at. Only
    rows of open windows are kept as state. Copies of a line carry the same
    written_at; the one that arrived first counts, wherever triggers begin.

    Time moves on with every row, also with those of unlisted files: a source
    that ends or falls silent closes its last windows by sending one."""
    waiting = stream.withWatermark("written_at", f"{late_after_s + clock_skew_s} seconds")
    rows = on_time(known_rows(waiting, text_files), late_after_s)
    first = rows.groupBy(F.window("written_at", window), "file_id", "file_name", "line_no").agg(
        F.min_by("line", F.struct("arrived_at", "batch_id")).alias("line"))
    lines = split_physical(first.select("file_id", "file_name", "line_no", "line", F.col("window.start").alias("window_start")))
    tokens = clean_tokens(lines, cleaning).select("window_start", "word")
    return _start(tokens, checkpoint, "append",
                  sinks.epoch_writer(out, lambda batch: top_k(count_words(batch, by="window_start"), k, by="window_start")),
                  available_now)


def read_windowed_top_words(spark: SparkSession, out: str) -> DataFrame:
    """window_start, rank, word, cnt of all windows closed so far."""
    schema = "window_start timestamp, rank bigint, word string, cnt bigint"
    return sinks.read_epochs(spark, out, schema).drop("epoch")


# -- late-line routing ------------------------------------------------------

def route_late_lines(stream: DataFrame, lines_out: str, quarantine_out: str, checkpoint: str,
                     late_after_s: int = LATE_AFTER_S, delay: str | None = DEDUP_DELAY,
                     available_now: bool = True) -> StreamingQuery:
    """Write on-time rows to the line table and late rows (lag above the
    bound) to the quarantine, with lag_s. Exact repeated rows are kept once
    (rows equal in file_id, line_no and batch_id are copies); both tables
    are written per epoch, so a replay overwrites itself. With delay None
    every row key is remembered; a delay bounds the state on arrival time
    as in first_arrivals."""
    keys = ["file_id", "line_no", "batch_id"]
    if delay is None:
        rows = stream.dropDuplicates(keys)
    else:
        rows = stream.withWatermark("arrived_at", delay).dropDuplicatesWithinWatermark(keys)

    def route(batch: DataFrame, epoch_id: int) -> None:
        sinks.write_epoch(on_time(batch, late_after_s).drop("epoch"), lines_out, epoch_id)
        q = late(batch, late_after_s).select(
            "file_id", "line_no", "batch_id", "written_at", "arrived_at", lag_seconds().alias("lag_s")
        )
        sinks.write_epoch(q, quarantine_out, epoch_id)

    return _start(rows, checkpoint, "append", route, available_now)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return sinks.read_epochs(spark, out).select(
        "file_id", "line_no", "batch_id", "written_at", "arrived_at", "lag_s"
    )
