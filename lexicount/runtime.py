"""Session-level helpers: shared work folders, size-checked broadcasts and
file-system operations on the cluster's file system (HDFS, S3A, local...).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimension tables below this many rows are broadcast; larger ones are joined
# with a shuffle. A row of a file catalog or stop list is well under 1 KiB, so
# this keeps every broadcast relation far below the driver's result limits.
BROADCAST_MAX_ROWS = 2_000_000

# A relation whose optimizer size estimate is at most this is broadcast with
# no counting job. For scans, filters, projections and semi/anti joins the
# estimate is an upper bound on the scanned bytes (it ignores selectivity);
# Parquet compression is the one way the decoded relation exceeds it, and the
# margin below Spark's broadcast limits covers that.
BROADCAST_MAX_BYTES = 32 * 1024 * 1024

# Staged tables are compressed on disk; one below this size on disk stays well
# under Spark's broadcast limits once decoded.
BROADCAST_STAGED_BYTES = 16 * 1024 * 1024


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    Jobs that need to cut lineage or stage a table write below it, so that
    the data lives on storage every executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/lexicount/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def session_settings(spark: SparkSession, wanted: Mapping[str, str]) -> Iterator[None]:
    """Settings for what runs or starts inside; afterwards the session has its own
    again."""
    before = {key: spark.conf.get(key, None) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of `df` in bytes, or None when the plan
    cannot be inspected."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def broadcast_if_small(
    df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES
) -> DataFrame:
    """Mark `df` for broadcast only when it is proven small.

    A relation whose size estimate is at most `max_bytes` is broadcast at
    once. Otherwise a bounded job counts it (it stops reading after
    max_rows + 1 rows) and it is broadcast only with at most `max_rows`
    rows; larger inputs are returned unchanged so the planner shuffles
    instead.
    """
    est = estimated_bytes(df)
    if est is not None and est <= max_bytes:
        return F.broadcast(df)
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet below the shared checkpoint folder and read it
    back.

    This cuts the lineage, so that a lost executor costs a reread instead of
    a recomputation, and gives later joins the true size of the table.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, max_bytes: int = BROADCAST_STAGED_BYTES) -> DataFrame:
    """Mark a staged table for broadcast when its size on disk allows it;
    otherwise return it as it is, for a shuffled join."""
    size = estimated_bytes(df)
    return F.broadcast(df) if size is not None and size <= max_bytes else df


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def rename_path(spark: SparkSession, src: str, dst: str) -> None:
    """Atomically move a folder on the same file system; fails if dst exists."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    if fs.exists(d):
        raise FileExistsError(f"output path already exists: {dst}")
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def replace_file(spark: SparkSession, src: str, dst: str) -> None:
    """Move the file `src` to `dst`, taking the place of a file there in the
    same step."""
    jvm, sc = spark.sparkContext._jvm, spark.sparkContext
    hadoop = jvm.org.apache.hadoop.fs
    _, source = _fs(spark, src)
    _, target = _fs(spark, dst)
    how = sc._gateway.new_array(hadoop.Options.Rename, 1)
    how[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(source.toUri(), sc._jsc.hadoopConfiguration())
    context.rename(source, target, how)


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below `path` (empty when it is absent)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p))


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file at `path` (a commit marker)."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a file or folder. Only for what the caller itself has written in
    this run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)
