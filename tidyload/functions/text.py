"""Text functions: missing-value tokens and the cleaning step's text normalisation.

Normalisation is lower-case, then squeeze white space, then title case, where title case
upper-cases every cased letter that starts the text or follows an uncased character (a digit,
punctuation mark or space), exactly like Python's ``str.title``. Spark's ``initcap`` only breaks
words at spaces, so the text is cut into alternating runs of cased and uncased characters and
``initcap`` is applied to each run; it uses the full title-case mapping, so a leading ``ß``
becomes ``Ss``. Everything stays a JVM expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that a CSV reader treats as missing values; an exact, case-sensitive, untrimmed match
# of a whole cell turns it into null.
NULL_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None", "<NA>",
    "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# One run of Unicode white space: Java's ASCII \s, the information separators U+001C-U+001F,
# NEXT LINE U+0085 and the separator categories (no-break space, line and paragraph separators).
WHITESPACE_RUN = r"[\s\x1c-\x1f\x85\p{Z}]+"

# A cased character: lower-case, upper-case or title-case (Java's binary properties include
# the Other_Lowercase and Other_Uppercase letters such as the ordinal indicators).
_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
CASE_RUNS = rf"[{_CASED}]+|[^{_CASED}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_null_token(c: Column | str) -> Column:
    """True when the value is exactly one of ``NULL_TOKENS`` (null for a null input)."""
    return _col(c).isin(*NULL_TOKENS)


def null_tokens(c: Column | str) -> Column:
    """The value, or null when it is exactly a missing-value token."""
    c = _col(c)
    return F.when(c.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def lower_case(c: Column | str) -> Column:
    return F.lower(_col(c))


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` only removes spaces)."""
    return F.regexp_replace(_col(c), f"^{WHITESPACE_RUN}|{WHITESPACE_RUN}$", "")


def squeeze_whitespace(c: Column | str) -> Column:
    """Replace every run of Unicode white space by one space and trim the ends."""
    return F.trim(F.regexp_replace(_col(c), WHITESPACE_RUN, " "))


def title_case(c: Column | str) -> Column:
    """Upper-case (title form) each cased letter that starts the text or follows an uncased one."""
    runs = F.regexp_extract_all(_col(c), F.lit(f"({CASE_RUNS})"), 1)
    return F.when(_col(c).isNull(), F.lit(None).cast("string")).otherwise(
        F.array_join(F.transform(runs, lambda r: F.initcap(r)), "")
    )


def normalize_text(c: Column | str) -> Column:
    """Lower-case, squeeze white space, then title-case; null stays null, blank becomes ''."""
    return title_case(squeeze_whitespace(lower_case(c)))
