"""Small DataFrame helpers shared by the operators of this subpackage."""

from __future__ import annotations

import ctypes
import functools
import gc
from collections.abc import Callable, Iterator

import pyarrow
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexicount.runtime import staged


def frugal(work: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """A function over batches that hands its memory back when it is done.

    Python workers serve many tasks, and what a task has freed would stay with
    its worker: several hundred MB after long texts, beside those of the next
    operator.
    """

    @functools.wraps(work)
    def run(batches: Iterator) -> Iterator:
        try:
            yield from work(batches)
        finally:
            gc.collect()
            pyarrow.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
            if trim:
                trim(0)

    return run


def _from_files(docs: DataFrame) -> bool:
    try:
        docs.select("_metadata.row_index", "_metadata.file_name")
    except AnalysisException:
        return False
    return True


def stored(docs: DataFrame) -> DataFrame:
    """`docs` as a table read from files, whose rows keep their places however
    often they are read; any other input is written to the shared folder."""
    return docs if _from_files(docs) else staged(docs, "documents")


def row_nonce() -> Column:
    """A number that tells rows of a stored() table apart even if all columns
    agree: it is made from the file's name and the row's place in it."""
    return F.xxhash64(F.col("_metadata.file_name"), F.col("_metadata.row_index"))
