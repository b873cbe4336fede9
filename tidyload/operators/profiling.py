"""Profiling operators: null counts, sorted distinct values, cardinality and skew estimates.

Each profile is one aggregate pass (combined map-side before any shuffle); per-table results
are unioned so several tables profile in one job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tidyload.sources.ordered import data_columns


def _missing(df: DataFrame, c: str) -> Column:
    """Null, or NaN for floating columns (pandas treats both as missing)."""
    if isinstance(df.schema[c].dataType, (DoubleType, FloatType)):
        return F.col(c).isNull() | F.isnan(c)
    return F.col(c).isNull()


def null_counts(df: DataFrame, table_name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: table_name, column_name, column_position (1-based), rows, null_count."""
    cols = list(columns) if columns is not None else data_columns(df)
    wide = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(_missing(df, c)).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    stacked = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(i + 1).cast("long").alias("column_position"),
                F.col(f"_n{i}").cast("long").alias("null_count"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return wide.select(
        F.lit(table_name).alias("table_name"),
        F.col("_rows").cast("long").alias("rows"),
        F.inline(stacked),
    ).select("table_name", "column_name", "column_position", "rows", "null_count")


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """The columns that hold any null (or NaN), in table order, with their counts."""
    return (
        null_counts(df, table_name)
        .where(F.col("null_count") > 0)
        .select("table_name", "column_name", "column_position", "null_count")
    )


def sorted_distinct(df: DataFrame, column: str, position_col: str = "position") -> DataFrame:
    """The distinct values of ``column`` numbered 1, 2, ... ascending, null last.

    Strings compare by Unicode code point (Spark compares UTF-8 bytes, which orders code
    points). Values are range-partitioned, each range is counted, and the small table of range
    counts gives every range its offset, so no single task ranks all values. The range-
    partitioned values are checkpointed so both uses see the same partitioning.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.col(column).asc_nulls_last()
    ranged = (
        df.select(column)
        .distinct()
        .repartitionByRange(n, order)
        .withColumn("_range", F.spark_partition_id())
        .checkpoint()
    )
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    w = Window.partitionBy("_range").orderBy(order)
    return ranged.join(offsets, "_range").select(
        (F.col("_offset") + F.row_number().over(w)).cast("long").alias(position_col), column
    )


def column_values(df: DataFrame, table_name: str) -> DataFrame:
    """Long form of a table: table_name, column_name, value (as text) and missing, per cell.

    Profiles of many columns then share one grouped aggregation instead of one sketch per
    column; the explode feeds the partial aggregation of the same task, so only one sketch
    per (table, column) and task crosses the shuffle.
    """
    cols = data_columns(df)
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                # Adding zero makes the two floating zeros one value, as they are in comparisons.
                (F.col(c) + 0.0 if isinstance(df.schema[c].dataType, (DoubleType, FloatType)) else F.col(c))
                .cast("string")
                .alias("value"),
                _missing(df, c).alias("missing"),
            )
            for c in cols
        ]
    )
    return df.select(F.lit(table_name).alias("table_name"), F.inline(cells))


def exact_column_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, nulls and the exact number of distinct values, from one grouped pass.

    Equal cells are combined before the shuffle, so a frequent value costs one row per task. NaN is
    a value; columns of empty tables count zero.
    """
    cells = reduce(DataFrame.unionByName, [column_values(df, name) for name, df in tables.items()])
    counted = cells.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    columns = [(name, c, None, 0) for name, df in tables.items() for c in data_columns(df)]
    every = cells.sparkSession.createDataFrame(columns, "table_name string, column_name string, value string, n long")
    return counted.unionByName(every).groupBy("table_name", "column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.count("value").alias("distinct_values"),
    )


def missing_causes(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows, rows with no value in it, and rows with no value in it alone.

    Each row's missing columns form one bit mask. Rows are counted by mask before the shuffle, and
    all figures follow from these few counts.
    """
    cols = data_columns(df)
    bits = [F.shiftleft(_missing(df, c).cast("long"), i) for i, c in enumerate(cols)]
    masks = df.groupBy(reduce(Column.bitwiseOR, bits).alias("mask")).agg(F.count(F.lit(1)).alias("n"))

    def rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    figures = [
        F.struct(
            F.lit(c).alias("column_name"),
            rows_where(F.lit(True)).alias("rows"),
            rows_where(F.col("mask").bitwiseAND(1 << i) != 0).alias("null_rows"),
            rows_where(F.col("mask") == 1 << i).alias("only_cause_rows"),
        )
        for i, c in enumerate(cols)
    ]
    return masks.agg(F.array(*figures).alias("figures")).select(F.lit(table_name).alias("table_name"), F.inline("figures"))


def column_cardinality(values: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per (table, column) of ``column_values`` rows: exact null_count and approx_distinct.

    ``approx_distinct`` is a HyperLogLog++ estimate of the distinct non-null values with
    relative standard deviation ``rsd``.
    """
    return values.groupBy("table_name", "column_name").agg(
        F.count_if("missing").cast("long").alias("null_count"),
        F.approx_count_distinct(F.when(~F.col("missing"), F.col("value")), rsd)
        .cast("double")
        .alias("approx_distinct"),
    )


def key_texts(df: DataFrame, table_name: str, key: Sequence[str]) -> DataFrame:
    """table_name and the key as text (composite keys as JSON), null when any part is null."""
    cols = list(key)
    present = None
    for c in cols:
        e = F.col(c).isNotNull()
        present = e if present is None else present & e
    text = F.col(cols[0]).cast("string") if len(cols) == 1 else F.to_json(F.struct(*cols))
    return df.select(F.lit(table_name).alias("table_name"), F.when(present, text).alias("key"))


def approx_distinct(keys: DataFrame, rsd: float = 0.005) -> DataFrame:
    """table_name, approx_keys: estimated distinct non-null keys of ``key_texts`` rows."""
    return keys.groupBy("table_name").agg(
        F.approx_count_distinct("key", rsd).cast("double").alias("approx_keys")
    )


def heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their share.

    Counting is an aggregation combined map-side, so a key holding a third of the rows costs
    one partial count per task. The total is one number taken from the same counts.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).collect()[0][0] or 0
    if total == 0:
        return counts.select(key, F.lit(0.0).alias("share")).limit(0)
    return counts.select(key, (F.col("_n") / F.lit(float(total))).alias("share")).where(
        F.col("share") >= min_share
    )


def quantiles(df: DataFrame, column: str, probabilities: Sequence[float], accuracy: int = 100_000) -> DataFrame:
    """One row per probability with a value of ``column`` at that rank (Greenwald-Khanna sketch).

    The rank error is at most n / ``accuracy``; the sketch is merged map-side.
    """
    probs = list(probabilities)
    q = df.where(F.col(column).isNotNull() & ~F.isnan(column)).agg(
        F.percentile_approx(column, probs, accuracy).alias("_q")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("quantile"), F.col("_q").alias("value"))
    return q.select(F.inline(pairs)).select(
        F.col("quantile").cast("double").alias("quantile"), F.col("value").cast("double").alias(column)
    )
