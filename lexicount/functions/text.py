"""Column-level text functions.

Every function here maps Columns to Columns with built-in Spark SQL
expressions only, so they stay inside whole-stage code generation and never
leave the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five token delimiters: space, tab, line feed, carriage return, form feed.
# Vertical tab, no-break space, ideographic space and U+2028 are not delimiters.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"

# A physical line ends at CRLF, CR or LF.
LINE_BREAK = r"\r\n|\r|\n"

# An optional sign followed by zero or more ASCII digits, anchored at both ends
# of the input (rlike searches, so the anchors make it a full match).
INTEGER_TOKEN = r"\A[-+]?[0-9]*\z"

# Pattern lists up to this length become nested expressions.
NESTED_PATTERNS = 50

BYTE_ORDER_MARK = "﻿"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c



def lowercase(c: Column | str) -> Column:
    """Lowercase a whole line (Unicode case mapping, independent of locale)."""
    return F.lower(_col(c))


def scrub(c: Column | str, patterns: Iterable[str]) -> Column:
    """Replace every match of each regex, applied in order, with one space.

    Patterns are Java regular expressions, not literals; each one sees the
    output of the one before it. In a short list each pattern is a literal in
    the plan, compiled once per task. A longer list is one array literal that
    the line runs through, since nesting an expression per pattern would
    exhaust the planner's stack.
    """
    patterns = list(patterns)
    if len(patterns) > NESTED_PATTERNS:
        return F.aggregate(F.lit(patterns), _col(c), lambda text, p: F.regexp_replace(text, p, F.lit(" ")))
    return reduce(lambda acc, p: F.regexp_replace(acc, F.lit(p), F.lit(" ")), patterns, _col(c))


def token_array(c: Column | str) -> Column:
    """Maximal runs of characters other than the five delimiters; never empty."""
    return F.regexp_extract_all(_col(c), F.lit(TOKEN_PATTERN), 0)


def is_integer_token(c: Column | str) -> Column:
    """True for tokens that are wholly an optional '+'/'-' and ASCII digits."""
    return _col(c).rlike(INTEGER_TOKEN)


def decode_base_name(uri: Column | str) -> Column:
    """Base name of a URI: the text after the last '/', percent-decoded as UTF-8.

    A literal '+' stays a plus (url_decode would read it as a space, so it is
    escaped first). A '%' that begins no escape stays as it is.
    """
    raw = F.substring_index(_col(uri), "/", -1)
    strays = F.regexp_replace(raw, "%(?![0-9A-Fa-f]{2})", "%25")
    decoded = F.try_url_decode(F.replace(strays, F.lit("+"), F.lit("%2B")))
    return F.coalesce(decoded, raw)


def is_hidden_name(name: Column | str) -> Column:
    """Hidden files start with '_' or '.'; directory scans skip them."""
    n = _col(name)
    return n.startswith("_") | n.startswith(".")


def file_label(name: Column | str) -> Column:
    """Report label of a file name: drop the last 4 characters, then every '-'.

    'play-one-1.txt' gives 'playone1'. If nothing is left, the label is the
    file name itself ('ab' gives 'ab').
    """
    n = _col(name)
    cut = F.replace(F.left(n, F.greatest(F.length(n) - 4, F.lit(0))), F.lit("-"), F.lit(""))
    return F.when(F.length(cut) > 0, cut).otherwise(n)


def strip_bom(c: Column | str) -> Column:
    """Remove one leading byte-order mark."""
    return F.regexp_replace(_col(c), F.lit("^" + BYTE_ORDER_MARK), F.lit(""))


def physical_lines(c: Column | str) -> Column:
    """Split stored text into physical lines at CRLF, CR or LF.

    One leading byte-order mark is removed and a terminator at the very end
    adds no piece; empty pieces in the middle are kept. Null gives null.
    """
    text = F.regexp_replace(strip_bom(c), F.lit(r"(?:\r\n|\r|\n)\z"), F.lit(""))
    return F.split(text, LINE_BREAK, -1)


def format_rank_line(rank: Column | str, word: Column | str, cnt: Column | str) -> Column:
    """Render '<rank>: <word>, <count>' without escaping ('41: you,, 1663')."""
    return F.format_string("%d: %s, %d", _col(rank), _col(word), _col(cnt))


def regex_compiles(pattern: Column | str) -> Column:
    """True when the pattern compiles as a Java regular expression.

    Evaluated on the executors with the JVM's own regex compiler, the one that
    regexp_replace uses, so validity matches what a scrub would do.
    """
    return F.call_function("try_reflect", F.lit("java.util.regex.Pattern"), F.lit("compile"),
                           _col(pattern)).isNotNull()
