"""Cleaning operators: fill, drop incomplete rows, column selection and table cleaning.

``clean_table`` decides per string column whether it holds timestamps. The decision fixes the
output schema, so it is one small action: a single aggregate per table that counts rows and
parseable values for every candidate column at once and returns one row to the driver.
Callers can pin the decision (``timestamp_columns``) so the schema never depends on the data.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidyload.functions.text import normalize_text
from tidyload.functions.timestamps import parse_timestamp
from tidyload.sources.ordered import data_columns


def fill_nulls(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls of the named columns by fixed defaults; other values are unchanged."""
    missing = [c for c in defaults if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns {missing}")
    return df.select(
        *[
            F.coalesce(F.col(c), F.lit(defaults[c]).cast(df.schema[c].dataType)).alias(c)
            if c in defaults
            else F.col(c)
            for c in df.columns
        ]
    )


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null (or a floating NaN) in any data column, or in ``subset``."""
    cols = list(subset) if subset is not None else data_columns(df)
    return df.na.drop(how="any", subset=cols)


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Remove named columns; an absent name is an error, unlike ``DataFrame.drop``."""
    columns = list(columns)
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"cannot drop absent columns {missing}")
    return df.drop(*columns)


def select_by_suffix(df: DataFrame, suffix: str, keep: bool = True) -> DataFrame:
    """Keep (or drop) the columns whose name ends with ``suffix``."""
    return df.select(*[c for c in df.columns if c.endswith(suffix) == keep])


def text_columns(df: DataFrame) -> list[str]:
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, StringType) and not f.name.startswith("_")
    ]


@dataclass(frozen=True)
class Vote:
    column: str
    rows: int
    parsed: int

    @property
    def is_timestamp(self) -> bool:
        return self.rows > 0 and 2 * self.parsed >= self.rows


def vote_counts(columns: Sequence[str]) -> list[Column]:
    """Aggregates that count rows and parseable values, also for use with ``DataFrame.observe``."""
    return [F.count(F.lit(1)).alias("_rows")] + [
        F.count(parse_timestamp(c)).alias(f"_p{i}") for i, c in enumerate(columns)
    ]


def votes_from(counts: Mapping[str, int], columns: Sequence[str]) -> dict[str, Vote]:
    """The votes of ``columns``, given the result of their ``vote_counts``."""
    return {c: Vote(c, int(counts["_rows"]), int(counts[f"_p{i}"])) for i, c in enumerate(columns)}


def timestamp_votes(df: DataFrame, columns: Sequence[str]) -> dict[str, Vote]:
    """Count rows and parseable values of each column in one aggregate (one row returned)."""
    return votes_from(df.agg(*vote_counts(columns)).first().asDict(), columns) if columns else {}


def clean_by_votes(df: DataFrame, votes: Mapping[str, Vote]) -> DataFrame:
    """Parse the columns voted timestamps and normalise the others; an empty table keeps its types."""
    if not any(v.rows for v in votes.values()):
        return df
    return clean_columns(df, [c for c, v in votes.items() if v.is_timestamp], [c for c, v in votes.items() if not v.is_timestamp])


def clean_columns(
    df: DataFrame, timestamp_columns: Iterable[str], text_cols: Iterable[str]
) -> DataFrame:
    """Parse ``timestamp_columns``, normalise ``text_cols``, pass every other column."""
    ts, tx = set(timestamp_columns), set(text_cols)
    return df.select(
        *[
            parse_timestamp(c).alias(c)
            if c in ts
            else normalize_text(c).alias(c)
            if c in tx
            else F.col(c)
            for c in df.columns
        ]
    )


def clean_table(
    df: DataFrame,
    timestamp_columns: Iterable[str] | None = None,
    skip: Iterable[str] = (),
    vote_on: DataFrame | None = None,
) -> DataFrame:
    """Clean every string column: a timestamp where at least half the rows parse, else text.

    Nulls count as failures in the vote and a tie goes to timestamp; an empty table keeps its
    types. With ``timestamp_columns`` there is no vote: those columns are parsed and the other
    string columns are text-cleaned. Columns in ``skip`` pass unchanged. ``vote_on`` lets the
    vote run on another frame with the same columns (by default ``df`` itself).
    """
    skip = set(skip)
    candidates = [c for c in text_columns(df) if c not in skip]
    if timestamp_columns is not None:
        ts = [c for c in candidates if c in set(timestamp_columns)]
    else:
        return clean_by_votes(df, timestamp_votes(vote_on if vote_on is not None else df, candidates))
    text = [c for c in candidates if c not in ts]
    return clean_columns(df, ts, text)
