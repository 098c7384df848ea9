"""Column functions: text normalisation, tokenizing and report formatting."""

from lexicount.functions.text import (
    INTEGER_TOKEN,
    LINE_BREAK,
    TOKEN_PATTERN,
    decode_base_name,
    file_label,
    format_rank_line,
    is_hidden_name,
    is_integer_token,
    lowercase,
    physical_lines,
    regex_compiles,
    scrub,
    strip_bom,
    token_array,
)

__all__ = [
    "INTEGER_TOKEN",
    "LINE_BREAK",
    "TOKEN_PATTERN",
    "decode_base_name",
    "file_label",
    "format_rank_line",
    "is_hidden_name",
    "is_integer_token",
    "lowercase",
    "physical_lines",
    "regex_compiles",
    "scrub",
    "strip_bom",
    "token_array",
]
