"""A corpus store: the tables of a term-frequency store and the derived
DataFrames every report starts from (corpus lines, cleaned tokens).

Building a report composes one logical plan over the Parquet scans, and
Catalyst prunes columns and pushes filters to them. Only the places of replaced
line copies are computed first, once per store.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.operators.tokens import Cleaning, clean_tokens
from lexicount.sources.files import file_catalog
from lexicount.sources.lines import corpus_lines, superseded_rows
from lexicount.sources.lists import scrub_set, stop_words
from lexicount.sources.tables import load_table

# The cleaning of the standard reports: scrub set, stop list, length and
# integer rules of the corpus report.
DEFAULT_SCRUB_SET = "punct"
DEFAULT_STOP_LIST = "english"
DEFAULT_MIN_LEN = 3


class CorpusStore:
    """Tables under one folder, `<base>/<table>.parquet`. `replaced` holds
    tables to use instead of the stored ones."""

    def __init__(self, spark: SparkSession, base: str, replaced: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base = base
        self.replaced = replaced or {}

    def table(self, name: str) -> DataFrame:
        return self.replaced[name] if name in self.replaced else load_table(self.spark, self.base, name)

    @cached_property
    def files(self) -> DataFrame:
        """The decoded file catalog (see sources.files.file_catalog)."""
        return file_catalog(self.table("text_files"))

    @cached_property
    def superseded(self) -> DataFrame:
        """Places of line rows that a later copy replaces."""
        return superseded_rows(self.table("text_lines"), self.table("text_files"), self.table("load_batches"))

    def lines(self, with_times: bool = False) -> DataFrame:
        """Corpus lines: file_id, file_name, line_no, piece, line [, batch_id,
        written_at, arrived_at]."""
        return corpus_lines(
            self.table("text_lines"), self.table("text_files"), self.table("load_batches"), self.superseded, with_times
        )

    def stop_words(self, list_name: str) -> DataFrame:
        return stop_words(self.table("stop_lists"), list_name)

    def patterns(self, set_name: str | None) -> list[str]:
        return [] if set_name is None else scrub_set(self.table("scrub_patterns"), set_name)

    def cleaning(
        self,
        scrub: str | None = DEFAULT_SCRUB_SET,
        stop: str | None = DEFAULT_STOP_LIST,
        min_len: int = DEFAULT_MIN_LEN,
        drop_ints: bool = True,
    ) -> Cleaning:
        """A Cleaning from named lists; missing or invalid lists raise here."""
        return Cleaning(
            patterns=tuple(self.patterns(scrub)),
            stopwords=None if stop is None else self.stop_words(stop),
            min_len=min_len,
            drop_ints=drop_ints,
        )

    def corpus_cleaning(self) -> Cleaning:
        """The corpus report's rules: 'punct', 'english', min_len 3, no integers."""
        return self.cleaning()

    def file_cleaning(self) -> Cleaning:
        """The per-file report's rules: 'punct', 'english', no length or integer filter."""
        return self.cleaning(min_len=1, drop_ints=False)

    def tokens(self, cleaning: Cleaning, with_pos: bool = False, with_times: bool = False) -> DataFrame:
        """Kept tokens with their line keys: file_id, file_name, line_no,
        piece, [pos,] word [, batch_id, written_at, arrived_at]."""
        return clean_tokens(self.lines(with_times), cleaning, with_pos=with_pos)

    def raw_tokens(self, scrub: str | None = DEFAULT_SCRUB_SET) -> DataFrame:
        """Lowercased, scrubbed tokens with no filter at all."""
        return self.tokens(Cleaning(patterns=tuple(self.patterns(scrub))))

    def file_attributes(self, *cols: str) -> DataFrame:
        """file_id plus catalog columns, for tagging corpus rows."""
        return self.files.select("file_id", *cols)


def with_file_attributes(df: DataFrame, store: CorpusStore, *cols: str) -> DataFrame:
    """Join catalog attributes (collection, lang, label...) onto rows by file_id."""
    from lexicount.runtime import broadcast_if_small

    return df.join(broadcast_if_small(store.file_attributes(*cols)), "file_id")


def normalised_lang(col: str = "lang"):
    """Declared language trimmed and lowercased; null becomes 'und'."""
    return F.coalesce(F.lower(F.trim(F.col(col))), F.lit("und"))
