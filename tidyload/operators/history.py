"""Version history: when each state of a row was valid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyload.sources.ordered import ORD, data_columns


def version_history(df: DataFrame, keys: Sequence[str], seen_at: str, order_by: str = ORD) -> DataFrame:
    """One row per version of each key: its columns, ``valid_from`` and ``valid_to``.

    Rows of a key follow each other by ``seen_at``; of those seen at the same time only the last by
    ``order_by`` counts. A row starts a version if any other column differs from the row before it, so a
    state that comes back is a version of its own. Two nulls are equal. ``valid_to`` is the start of the
    next version and null for the latest. All steps use one partitioning and one sort order.
    """
    values = [c for c in data_columns(df) if c not in (*keys, seen_at)]
    rows = Window.partitionBy(*keys).orderBy(seen_at, order_by)
    next_seen = F.lead(F.struct(seen_at)).over(rows)
    last = df.withColumn("_last", ~next_seen.eqNullSafe(F.struct(seen_at))).where("_last")
    before = F.lag(F.struct(*values)).over(rows)
    starts = last.withColumn("_starts", ~before.eqNullSafe(F.struct(*values))).where("_starts")
    return starts.select(
        *keys, *values, F.col(seen_at).alias("valid_from"), F.lead(seen_at).over(rows).alias("valid_to")
    )
