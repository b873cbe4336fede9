"""Key ranges of similar size, for reading a table in parallel parts that together hold every row once."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyload.sources.ordered import ORD

#: Rows drawn to place the bounds. A range then misses its intended share by under 1 % of the table.
SAMPLE_ROWS = 20_000


@dataclass(frozen=True)
class KeyRange:
    """Keys from ``lower`` (included) up to ``upper`` (excluded), without a bound where null, or all null keys."""

    lower: str | None = None
    upper: str | None = None
    nulls: bool = False

    def condition(self, column: str) -> str:
        """SQL that selects the range's rows, for Spark or a database that compares text by code point."""
        if self.nulls:
            return f"{column} IS NULL"
        bounds = [f"{column} {sign} {_quoted(b)}" for sign, b in ((">=", self.lower), ("<", self.upper)) if b is not None]
        return " AND ".join(bounds) or f"{column} IS NOT NULL"


def _quoted(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def balanced_ranges(keys: Iterable[str], parts: int = 12) -> list[KeyRange]:
    """Ranges that cover all texts, each with about ``1 / parts`` of the given ``keys`` or less, and the nulls' own.

    A key that alone exceeds this share gets a range to itself. There are at most ``2 * parts + 2`` ranges.
    """
    counts = sorted(Counter(keys).items())
    most, held, bounds = sum(n for _, n in counts) / parts, 0, []
    for i, (key, n) in enumerate(counts):
        if i and held + n > most:
            bounds.append(key)
            held = 0
        held += n
        if n > most:
            if i and bounds[-1:] != [key]:
                bounds.append(key)
            bounds.append(key + "\0")  # the next text after the key: it stays alone
            held = 0
    edges = [None, *dict.fromkeys(bounds), None]
    return [KeyRange(a, b) for a, b in zip(edges, edges[1:])] + [KeyRange(nulls=True)]


def sampled_ranges(df: DataFrame, key: str, parts: int = 12, sample_rows: int = SAMPLE_ROWS) -> list[KeyRange]:
    """``balanced_ranges`` of a staged table, from the keys of ``sample_rows`` rows drawn by their position's hash.

    The sample does not depend on partitioning, and small tables are in it whole.
    """
    drawn = df.where(F.col(key).isNotNull()).select(key, F.xxhash64(ORD).alias("_draw")).orderBy("_draw").limit(sample_rows)
    return balanced_ranges((r[0] for r in drawn.collect()), parts)
