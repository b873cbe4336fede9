"""The transform step of one table, as a chain of operators driven by its ``TableSpec``.

Order matters and follows the daily job: keep the first row per key, fill defaults, swap
natural keys for surrogate keys, read integer columns, clean text and timestamps (the vote
runs on the de-duplicated rows, orphans included), drop incomplete rows, and de-duplicate
again. The second keep-first pass only matters for whole-row de-duplication, where cleaning
can make case and spacing variants equal; for keyed tables it cannot change anything, because
the key was unique after the first pass and the key maps are one-to-one, so it is skipped.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyload.functions.timestamps import parses_as_timestamp
from tidyload.operators.cleaning import clean_table, drop_incomplete, fill_nulls, text_columns
from tidyload.operators.dedup import dedup_first, dedup_rows
from tidyload.operators.keys import apply_key_map, with_packed_keys
from tidyload.plans.spec import TableSpec
from tidyload.sources.ordered import data_columns

#: In rows that cleaning will drop, stands for every text that shows a timestamp.
SOME_TIMESTAMP = "1/1/2000 0:00"


def integer_value(c: Column | str) -> Column:
    """The integer a text holds ('01046' gives 1046), or null when it is not an integer."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(r"^[+-]?[0-9]+\z"), c.try_cast("bigint"))


def with_integers(df: DataFrame, columns) -> DataFrame:
    cols = set(columns)
    return df.select(*[integer_value(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def shorten_incomplete(staged: DataFrame, spec: TableSpec) -> DataFrame:
    """``staged`` without the texts of rows that cleaning will drop, so that these are not shuffled.

    A row that lacks a value still counts: it can be the first of its key, and its texts take part in the
    timestamp vote. For that its keys and which of its texts are timestamps suffice. Not for tables that
    drop repeated rows, since these compare every text.
    """
    if spec.dedup_key is None:
        return staged
    # A missing key can have an id, and some missing values are filled.
    needed = [c for c in data_columns(staged) if c not in spec.entity_columns and c not in spec.fills]
    lost = reduce(Column.__or__, [F.col(c).isNull() for c in needed], F.lit(False))
    texts = {c for c in text_columns(staged) if c not in spec.entity_columns and c not in spec.dedup_key}
    return staged.select(
        *[
            F.when(~lost, F.col(c)).when(parses_as_timestamp(c), F.lit(SOME_TIMESTAMP)).alias(c) if c in texts else F.col(c)
            for c in staged.columns
        ]
    )


def first_pass(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Step 1: keep the first row per de-duplication key (or drop repeated rows).

    With a key of several columns (or of all), rows are dealt out by the one whose id is looked up next.
    """
    if spec.integer_before_dedup:
        df = with_integers(df, spec.integer_columns)
    if spec.dedup_key is None:
        return dedup_rows(df, dealt_by=next(iter(spec.entity_columns), None))
    first = spec.dedup_key[0]
    return dedup_first(df, spec.dedup_key, dealt_by=first if len(spec.dedup_key) > 1 and first in spec.entity_columns else None)


def prepare_table(staged: DataFrame, spec: TableSpec, key_maps: Mapping[str, DataFrame]) -> DataFrame:
    """Steps before cleaning: keep-first, fill defaults, swap keys, read integer columns."""
    df = first_pass(with_packed_keys(staged, spec.entity_columns), spec)
    if spec.fills:
        df = fill_nulls(df, spec.fills)
    for column, entity in spec.entity_columns.items():
        df = apply_key_map(df, column, key_maps[entity])
    if not spec.integer_before_dedup and spec.integer_columns:
        df = with_integers(df, spec.integer_columns)
    return df


def finish_table(cleaned: DataFrame, spec: TableSpec) -> DataFrame:
    """Steps after cleaning: drop incomplete rows, drop repeats again."""
    df = drop_incomplete(cleaned)
    if spec.dedup_key is None:
        df = dedup_rows(df)
    return df


def transform_table(
    staged: DataFrame,
    spec: TableSpec,
    key_maps: Mapping[str, DataFrame],
    timestamp_columns=None,
) -> DataFrame:
    """Clean one staged table. ``key_maps`` maps entity -> (natural_key, surrogate_id)."""
    return finish_table(clean_table(prepare_table(staged, spec, key_maps), timestamp_columns), spec)
