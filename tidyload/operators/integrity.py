"""Referential integrity: drop rows whose foreign keys have no parent.

A semi join keeps each child row at most once however often its parent key repeats, and
never widens the child. Parent key sets are distinct by construction of the semi join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def drop_orphans(child: DataFrame, links: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Keep rows of ``child`` whose every ``(column, parent, parent_column)`` link resolves.

    Keys compare exactly and a null key has no parent.
    """
    out = child
    for column, parent, parent_column in links:
        keys = parent.select(parent[parent_column].alias("_pk")).where("_pk IS NOT NULL")
        out = out.join(keys, out[column] == keys["_pk"], "left_semi")
    return out
