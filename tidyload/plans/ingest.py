"""Ingest jobs for file exports and database tables: read with the declared schema, stage.

The readers never infer types: the declared schema of each source (``SOURCE_SCHEMAS``) is
applied, so a type cannot change from one delivery to the next. Tokens are nulled and the
source order recorded exactly as for the Parquet sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from tidyload.plans.etl import without_internal
from tidyload.plans.spec import declared_schema
from tidyload.sources.csv import read_csv_declared
from tidyload.sources.jdbc import read_jdbc_partitioned
from tidyload.sources.json_doc import read_json_document
from tidyload.sources.ordered import ORD
from tidyload.sources.staging import read_staged, stage_table


def stage_csv_export(
    spark: SparkSession, table: str, files: str | list[str], staging_path: str, multiline: bool = False
) -> DataFrame:
    """Read headed CSV files of ``table`` with its declared schema and stage them."""
    df = read_csv_declared(spark, files, declared_schema(table), multiline=multiline)
    stage_table(df, staging_path, table)
    return without_internal(read_staged(spark, staging_path))


def stage_json_document(
    spark: SparkSession, table: str, path: str, staging_path: str, shape: str | None = None
) -> DataFrame:
    """Read one JSON document of ``table`` (array of records or object of columns) and stage it."""
    df = read_json_document(spark, path, declared_schema(table), shape)
    stage_table(df, staging_path, table)
    return without_internal(read_staged(spark, staging_path))


def stage_jdbc_table(
    spark: SparkSession,
    table: str,
    url: str,
    db_table: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    staging_path: str,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Copy a database table into staging with a partitioned parallel read.

    A database table has no row order; the partition column (a numeric row id) orders it.
    """
    from pyspark.sql import functions as F

    df = read_jdbc_partitioned(
        spark, url, db_table, partition_column, lower_bound, upper_bound, num_partitions, properties
    )
    cols = [f.name for f in declared_schema(table)]
    df = df.select(*cols, F.col(partition_column).cast("long").alias(ORD))
    stage_table(df, staging_path, table)
    return without_internal(read_staged(spark, staging_path))
