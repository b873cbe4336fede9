"""Column-level functions; every one is a native Spark expression (no Python UDF)."""

from tidyload.functions.text import (
    NULL_TOKENS,
    lower_case,
    normalize_text,
    null_tokens,
    squeeze_whitespace,
    title_case,
)
from tidyload.functions.timestamps import TIMESTAMP_TEXT, parse_timestamp, parses_as_timestamp

__all__ = [
    "NULL_TOKENS",
    "TIMESTAMP_TEXT",
    "lower_case",
    "normalize_text",
    "null_tokens",
    "parse_timestamp",
    "parses_as_timestamp",
    "squeeze_whitespace",
    "title_case",
]
