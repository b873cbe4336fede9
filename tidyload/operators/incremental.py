"""Change handling between today's rows and a target table.

All matching is null-safe (``<=>``), which Spark still plans as a hash or sort-merge join.
Anti and semi joins never multiply rows, so ``new_rows`` and ``matched_rows`` split today's
rows exactly, whatever the target holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyload.operators.keys import number_rows


def _on(left: DataFrame, right: DataFrame, keys: Sequence[str], rename: dict[str, str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[rename.get(k, k)])
        cond = c if cond is None else cond & c
    return cond


def match_rows(
    today: DataFrame, target: DataFrame, keys: Sequence[str], suffix: str = "_final"
) -> DataFrame:
    """Left join of today's rows with target rows of equal keys, with a ``_merge`` marker.

    Today's columns keep their names; target columns that clash get ``suffix``; the other
    target columns keep theirs. ``_merge`` is 'both' for a match and 'left_only' otherwise. A
    target key held by several rows pairs today's row with each of them.
    """
    keys = list(keys)
    rename = {}
    for c in target.columns:
        if c in keys:
            rename[c] = f"_key_{c}"
        elif c in today.columns:
            rename[c] = f"{c}{suffix}"
        else:
            rename[c] = c
    t = target.select(*[F.col(c).alias(rename[c]) for c in target.columns]).withColumn(
        "_matched", F.lit(True)
    )
    joined = today.join(t, _on(today, t, keys, {k: f"_key_{k}" for k in keys}), "left")
    extra = [rename[c] for c in target.columns if c not in keys]
    return joined.select(
        *[today[c] for c in today.columns],
        *[t[c] for c in extra],
        F.when(t["_matched"], F.lit("both")).otherwise(F.lit("left_only")).alias("_merge"),
    )


def split_by_match(matched: DataFrame, value: str) -> DataFrame:
    """Rows of ``match_rows`` output whose ``_merge`` equals ``value``."""
    return matched.where(F.col("_merge") == value)


def new_rows(today: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Today's rows whose key the target does not hold (only the target's keys are read)."""
    t = target.select(*[F.col(k).alias(f"_key_{k}") for k in keys])
    return today.join(t, _on(today, t, keys, {k: f"_key_{k}" for k in keys}), "left_anti")


def matched_rows(today: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Today's rows whose key the target holds, each once, with today's values."""
    t = target.select(*[F.col(k).alias(f"_key_{k}") for k in keys])
    return today.join(t, _on(today, t, keys, {k: f"_key_{k}" for k in keys}), "left_semi")


def changed_rows(
    today: DataFrame, target: DataFrame, keys: Sequence[str], compare: Sequence[str]
) -> DataFrame:
    """Today's rows matching a target row on ``keys`` that differs in any ``compare`` column.

    Two nulls are equal, a null and a value differ. A semi join with the difference in its
    condition returns each of today's rows at most once.
    """
    cols = list(keys) + [c for c in compare if c not in keys]
    t = target.select(*[F.col(c).alias(f"_t_{c}") for c in cols])
    same = None
    for c in compare:
        e = today[c].eqNullSafe(t[f"_t_{c}"])
        same = e if same is None else same & e
    cond = _on(today, t, keys, {k: f"_t_{k}" for k in keys}) & ~same
    return today.join(t, cond, "left_semi")


def delete_by_keys(target: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """The target without rows whose key is in ``keys_df``; keys never become query text."""
    k = keys_df.select(*[F.col(c).alias(f"_key_{c}") for c in on])
    return target.join(k, _on(target, k, on, {c: f"_key_{c}" for c in on}), "left_anti")


def upsert_rows(target: DataFrame, today: DataFrame, on: Sequence[str]) -> DataFrame:
    """Target rows whose key is absent today, plus all of today's rows (by target columns)."""
    kept = delete_by_keys(target, today.select(*on), on)
    return kept.unionByName(today.select(*target.columns))


def mark_replaced(target: DataFrame, today: DataFrame, on: Sequence[str], change: str = "_change") -> DataFrame:
    """All target rows, then all of today's (by target columns), with what an update does to each.

    ``change`` is 'deleted' for target rows whose key occurs today, 'kept' for the others and
    'inserted' for today's rows, so one pass can count all three and write the new table.
    """
    keys = today.select(*[F.col(k).alias(f"_key_{k}") for k in on]).distinct().withColumn("_replaced", F.lit(True))
    held = target.join(keys, _on(target, keys, on, {k: f"_key_{k}" for k in on}), "left").select(
        *target.columns, F.when(F.col("_replaced"), "deleted").otherwise("kept").alias(change)
    )
    return held.unionByName(today.select(*target.columns, F.lit("inserted").alias(change)))


def with_identity(rows: DataFrame, order_col: str, identity: str, first_id: int) -> DataFrame:
    """Number rows ``first_id, first_id + 1, ...`` following the unique long ``order_col``.

    Any identity value the rows already carry is ignored. Numbering uses the bucketed
    ranking of ``number_rows``, so no task sees more than a bucket of rows.
    """
    if identity in rows.columns:
        rows = rows.drop(identity)
    numbered = number_rows(rows, order_col, identity, first_id)
    return numbered.select(identity, *rows.columns)
