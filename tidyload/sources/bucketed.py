"""Warehouse tables stored in buckets of their key, so that matching today's rows never moves them.

A daily load compares a few new rows with everything the warehouse holds. Where both sides are
partitioned by the key, Spark joins them bucket by bucket: only today's rows are shuffled, into the
buckets of the stored table. Buckets are a property of catalog tables, so the table is named in the
session's catalog, while its files stay in a folder of the caller's choice. A later session names them again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def write_bucketed(rows: DataFrame, table: str, path: str, keys: Sequence[str], buckets: int) -> DataFrame:
    """Store ``rows`` in a new folder ``path`` as the catalog table ``table``, in buckets of ``keys``.

    Choose so many buckets that one fits into a task's memory for years to come. The rows are dealt by the
    keys first, so each bucket is one file.
    """
    dealt = rows.repartition(buckets, *keys)
    dealt.write.bucketBy(buckets, *keys).sortBy(*keys).option("path", path).format("parquet").saveAsTable(table)
    return rows.sparkSession.table(table)


def attach_bucketed(spark: SparkSession, table: str, path: str, keys: Sequence[str], buckets: int) -> DataFrame:
    """Name the files that ``write_bucketed`` stored below ``path`` in the catalog of another session."""
    fields = ", ".join(f"{_quoted(f.name)} {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
    by = ", ".join(map(_quoted, keys))
    spark.sql(
        f"CREATE TABLE {_quoted(table)} ({fields}) USING parquet CLUSTERED BY ({by}) SORTED BY ({by}) INTO {int(buckets)} BUCKETS "
        "LOCATION '" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )
    return spark.table(table)


def rows_not_held(today: DataFrame, held: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Today's rows whose key the bucketed table ``held`` lacks; only today's rows are shuffled.

    A null in a key equals nothing, so such rows always count as new: a null-safe comparison would
    hide the buckets from the planner.
    """
    stored = held.select(*[F.col(k).alias(f"_held_{k}") for k in keys])
    same = [F.col(k) == F.col(f"_held_{k}") for k in keys]
    return today.join(stored, same, "left_anti")


def append_bucketed(rows: DataFrame, table: str) -> None:
    """Add ``rows`` to a bucketed table, into the buckets it has; one file for each bucket that gets any."""
    rows.select(*rows.sparkSession.table(table).columns).write.insertInto(table)
