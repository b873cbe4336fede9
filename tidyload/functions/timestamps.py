"""Parsing of the exports' month/day/year hour:minute text timestamps.

A text parses when it is, in full, ``M/d/yyyy H:mm``: month, day, hour and minute of one or two
ASCII digits, a four-digit year, one or more white-space characters between date and time and
nothing before or after, naming a real calendar date and time. The result is a wall-clock
``timestamp_ntz`` with zero seconds. ``try_make_timestamp_ntz`` builds it from the fields, so no
session time zone can shift a value (a daylight-saving gap stays as written) and impossible dates
give null instead of an error under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidyload.functions.text import WHITESPACE_RUN

# Month/day/year hour:minute, anchored at both ends (\z: no trailing line break allowed).
TIMESTAMP_TEXT = r"^(\d{1,2})/(\d{1,2})/(\d{4})" + WHITESPACE_RUN + r"(\d{1,2}):(\d{1,2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: Column | str) -> Column:
    """The text as ``timestamp_ntz``, or null when it is malformed or names no real time."""
    c = _col(c)
    # One match decides the form; the fields are then cut at their separators, which costs far less
    # than a match for each of them.
    date, after_date = F.substring_index(c, "/", 2), F.substring_index(c, "/", -1)
    # The hour is the last two characters before the colon, or the last one after white space.
    before_minute = F.right(F.substring_index(c, ":", 1), F.lit(2))
    hour = F.when(F.left(before_minute, F.lit(1)).between("0", "9"), before_minute).otherwise(F.right(before_minute, F.lit(1)))
    texts = (
        F.left(after_date, F.lit(4)), F.substring_index(date, "/", 1), F.substring_index(date, "/", -1),
        hour, F.substring_index(c, ":", -1),
    )
    year, month, day, hours, minutes = (text.try_cast("int") for text in texts)
    return F.when(
        c.rlike(TIMESTAMP_TEXT) & (year >= 1),
        F.try_make_timestamp_ntz(year, month, day, hours, minutes, F.lit(0)),
    )


# Three groups of digits joined by two equal separators, the year first or last with four digits,
# and perhaps a time. White space may surround the text and stands before the time.
_SPACE = f"(?:{WHITESPACE_RUN})?"
DATE_TEXT = (
    rf"^{_SPACE}(?=\d{{4}}[-/.]\d{{1,2}}[-/.]\d{{1,2}}(?!\d)|\d{{1,2}}[-/.]\d{{1,2}}[-/.]\d{{4}})(\d+)([-/.])(\d+)\2(\d+)"
    rf"(?:{WHITESPACE_RUN}(\d{{1,2}}):(\d{{1,2}})(?::(\d{{1,2}}))?)?{_SPACE}\z"
)
#: The places of year, month and day in a date text.
FIELD_ORDERS = {"year_first": (1, 3, 4), "month_first": (4, 1, 3), "day_first": (4, 3, 1)}


def shows_date(c: Column | str) -> Column:
    """True for texts that show a date, whether or not it is a real one."""
    return _col(c).rlike(DATE_TEXT)


def date_part(c: Column | str, place: int) -> Column:
    """The ``place``-th part of a date text; the separator is part 2."""
    return F.regexp_extract(_col(c), DATE_TEXT, place)


def parse_date_time(c: Column | str, field_order: str) -> Column:
    """A date text with the given order of fields as ``timestamp_ntz``, or null when it names no real time."""
    year, month, day = (date_part(c, i).try_cast("int") for i in FIELD_ORDERS[field_order])
    hour, minute, second = (F.coalesce(date_part(c, i).try_cast("int"), F.lit(0)) for i in (5, 6, 7))
    four_digits = F.length(date_part(c, FIELD_ORDERS[field_order][0])) == 4
    return F.when(
        shows_date(c) & four_digits & (year >= 1) & (second < 60),
        F.try_make_timestamp_ntz(year, month, day, hour, minute, second),
    )


def parses_as_timestamp(c: Column | str) -> Column:
    """True when ``parse_timestamp`` gives a value."""
    return parse_timestamp(c).isNotNull()


def wall_clock_seconds(start: Column, end: Column) -> Column:
    """Seconds between two wall-clock timestamps, whatever the session's time zone does between them."""
    return (end.cast("timestamp_ntz") - start.cast("timestamp_ntz")).cast("interval second").cast("decimal(18,6)")
