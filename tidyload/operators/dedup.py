"""De-duplication that keeps the first row in source order.

``dropDuplicates(keys)`` keeps an arbitrary row. ``row_number() = 1`` over a window partitioned
by the key and ordered by ``_ord`` is deterministic, and Spark plans it with a partial
``WindowGroupLimit`` before the shuffle: every map task keeps only its first row per key, so
even a key holding a third of all rows sends at most one row per task through the shuffle.
Null keys form one group, as they do in pandas.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyload.sources.ordered import ORD, data_columns


def dedup_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] | str = ORD,
    latest: bool = False,
    dealt_by: str | None = None,
) -> DataFrame:
    """Keep, for each value of ``keys``, the row that comes first by ``order_by``.

    With ``latest`` the row that comes last is kept instead. ``dealt_by`` names one of ``keys`` by which
    the rows are joined next: they are shuffled by it alone, once for both steps. All rows that share its
    value then meet in one task, so it suits keys with few rows each.
    """
    if dealt_by is not None:
        df = df.repartition(dealt_by)
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    sort = [F.col(c).desc_nulls_last() if latest else F.col(c).asc_nulls_last() for c in order]
    w = Window.partitionBy(*keys).orderBy(*sort)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def dedup_rows(
    df: DataFrame, columns: Sequence[str] | None = None, order_by: str = ORD, dealt_by: str | None = None
) -> DataFrame:
    """Remove rows equal in every data column to an earlier row; two nulls count as equal.

    This is a plain aggregation, combined map-side before the shuffle; the surviving row keeps
    the smallest ``order_by`` of its copies so it stays first in source order. With ``dealt_by``, one of
    the columns, rows are shuffled by it alone before they are combined, as in ``dedup_first``.
    """
    if dealt_by is not None:
        df = df.repartition(dealt_by)
    cols = list(columns) if columns is not None else data_columns(df)
    if order_by in df.columns:
        out = df.groupBy(*cols).agg(F.min(order_by).alias(order_by))
        return out.select(*cols, order_by)
    return df.select(*cols).distinct()
