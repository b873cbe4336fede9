"""Headed CSV exports read with a declared schema, never inferring types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidyload.functions.text import null_tokens

from tidyload.sources.ordered import order_text_rows


def read_csv_declared(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str,
    multiline: bool = False,
    ordered: bool = True,
) -> DataFrame:
    """Read headed, comma-separated, double-quote-quoted UTF-8 CSV files with ``schema``.

    ``enforceSchema=False`` makes Spark compare each file's header with the declared column
    names and fail the job on a mismatch. Quoted line breaks need ``multiline=True``, which
    makes each file a single task. Missing-value tokens are left as text here; staging nulls
    them. With ``ordered`` the result carries ``_ord`` (file path, then row position).
    """
    paths = [path] if isinstance(path, str) else list(path)
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("encoding", "UTF-8")
        .option("mode", "FAILFAST")
        .csv(paths)
    )
    if not ordered:
        return df
    return order_text_rows(df, len(df.inputFiles()))


def infer_column_types(df: DataFrame) -> DataFrame:
    """Give each all-text column the narrowest of long, double, boolean that all values fit.

    Types are decided by one aggregate (one row returned) counting, per string column, the
    non-null values each type cannot read; tokens are nulled first. Unlike Spark's CSV
    inference, ISO date texts stay strings, and a column of integers with gaps stays a long.
    """
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and not f.name.startswith("_")]
    cleaned = df.select(*[null_tokens(c).alias(c) if c in strings else F.col(c) for c in df.columns])
    if not strings:
        return cleaned
    candidates = ("bigint", "double", "boolean")
    aggs = []
    for i, c in enumerate(strings):
        for t in candidates:
            aggs.append(F.count_if(F.col(c).isNotNull() & F.col(c).try_cast(t).isNull()).alias(f"_{i}_{t}"))
        aggs.append(F.count(c).alias(f"_{i}_n"))
    row = cleaned.agg(*aggs).collect()[0]
    chosen = {}
    for i, c in enumerate(strings):
        if row[f"_{i}_n"] == 0:
            continue
        for t in candidates:
            if row[f"_{i}_{t}"] == 0:
                chosen[c] = t
                break
    return cleaned.select(*[F.col(c).try_cast(chosen[c]).alias(c) if c in chosen else F.col(c) for c in cleaned.columns])


def read_csv_inferred(spark: SparkSession, path: str | list[str], multiline: bool = False) -> DataFrame:
    """Read headed CSV files as text, null the tokens, then choose column types from the data."""
    paths = [path] if isinstance(path, str) else list(path)
    header = spark.read.option("header", True).option("multiLine", multiline).csv(paths).columns
    schema = StructType([StructField(c, StringType(), True) for c in header])
    return infer_column_types(read_csv_declared(spark, paths, schema, multiline=multiline))
