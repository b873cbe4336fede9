"""Partitioned reads of an operational database table over JDBC."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidyload.operators.ranges import KeyRange


def read_jdbc_partitioned(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel range queries on a numeric column.

    Spark splits ``[lower_bound, upper_bound]`` into strides; the first and last strides are
    open-ended, so every row is read exactly once whatever the bounds. The table has no
    inherent order, so the caller names ordering columns for order-sensitive steps.
    """
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=dict(properties or {}),
    )


def read_jdbc_by_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    key_column: str,
    ranges: Sequence[KeyRange],
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a table whose key is text with one query per range, for instance those of its last staged copy.

    ``balanced_ranges`` cover every key and the nulls once, so no row is read twice or missed, new
    keys included. The database must compare the key column by code point (a binary collation).
    """
    predicates = [r.condition(key_column) for r in ranges]
    return spark.read.jdbc(url, table, predicates=predicates, properties=dict(properties or {}))
