"""Token operators: explode lines into tokens and filter them.

The order is fixed: lowercase, scrub, tokenize, filter. Every step is a
built-in expression, so a line is lowercased, scrubbed, split and filtered
inside one generated stage with no Python in the loop.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicount.functions.text import is_integer_token, lowercase, scrub, token_array


def tokenize(df: DataFrame, col: str = "line", out: str = "word", with_pos: bool = False) -> DataFrame:
    """One row per token of `col`, keeping the other columns.

    Tokens are maximal runs of characters other than space, tab, LF, CR and
    form feed; null, empty and delimiter-only text gives no rows. with_pos
    adds `pos`, the token's 1-based position in its text.
    """
    others = [c for c in df.columns if c != col]
    if with_pos:
        return df.select(*others, F.posexplode(token_array(col)).alias("pos", out)).withColumn(
            "pos", (F.col("pos") + 1).cast("bigint")
        )
    return df.select(*others, F.explode(token_array(col)).alias(out))


def drop_short(df: DataFrame, min_len: int = 3, col: str = "word") -> DataFrame:
    """Drop tokens shorter than min_len code points."""
    return df.where(F.length(col) >= min_len) if min_len > 1 else df


def drop_integers(df: DataFrame, col: str = "word") -> DataFrame:
    """Drop tokens that are an optional sign and ASCII digits only."""
    return df.where(~is_integer_token(col))


def drop_stopwords(df: DataFrame, stop_df: DataFrame, col: str = "word") -> DataFrame:
    """Drop tokens exactly equal to a stop word.

    A left anti join; list loaders mark lists of checked small size for
    broadcast, so the join runs map-side next to the tokenizer.
    """
    return df.join(stop_df.select(F.col("word").alias(col)), col, "left_anti")


@dataclass(frozen=True)
class Cleaning:
    """How lines become kept tokens.

    patterns: ordered scrub regexes; stopwords: DataFrame with a `word`
    column, or None; min_len: shortest kept token (1 keeps all);
    drop_ints: drop integer tokens.
    """

    patterns: Sequence[str] = ()
    stopwords: DataFrame | None = field(default=None, compare=False)
    min_len: int = 1
    drop_ints: bool = False

    def but(self, **changes) -> "Cleaning":
        values = {
            "patterns": self.patterns,
            "stopwords": self.stopwords,
            "min_len": self.min_len,
            "drop_ints": self.drop_ints,
        }
        values.update(changes)
        return Cleaning(**values)


def normalise(df: DataFrame, patterns: Sequence[str] = (), col: str = "line") -> DataFrame:
    """Lowercase `col` as a whole, then scrub it with the ordered patterns."""
    return df.withColumn(col, scrub(lowercase(col), patterns))


def clean_tokens(lines: DataFrame, cleaning: Cleaning, col: str = "line", with_pos: bool = False) -> DataFrame:
    """Kept tokens of `lines` under `cleaning`, one row each, as `word`."""
    toks = tokenize(normalise(lines, cleaning.patterns, col), col, "word", with_pos)
    toks = drop_short(toks, cleaning.min_len)
    if cleaning.drop_ints:
        toks = drop_integers(toks)
    if cleaning.stopwords is not None:
        toks = drop_stopwords(toks, cleaning.stopwords)
    return toks


def keep_word(cleaning: Cleaning, col: str = "word"):
    """The length and integer rules of `cleaning` as one predicate on a word.

    Because they depend on the word alone, they give the same result before
    or after counting, which lets reports share one count table.
    """
    cond = F.lit(True)
    if cleaning.min_len > 1:
        cond = cond & (F.length(col) >= cleaning.min_len)
    if cleaning.drop_ints:
        cond = cond & ~is_integer_token(col)
    return cond
