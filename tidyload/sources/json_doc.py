"""A table delivered as one JSON document: an array of records or an object of columns."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from tidyload.sources.ordered import ORD, order_text_rows


OPENING = re.compile(r'\s*(\[)|\s*\{\s*(?:"(?:[^"\\]|\\.)*"\s*:\s*([^\s])|\})')


def json_document_shape(spark: SparkSession, path: str) -> str:
    """What the document's first characters show.

    ``records`` for an array, ``columns`` for an object of arrays, ``rows_by_name`` for an object of
    objects, and ``lines`` for records one a line. An empty file counts as an array.
    """
    lines = spark.read.text(path).where(F.trim("value") != "").select(F.substring("value", 1, 4096)).limit(4).collect()
    if not lines:
        return "records"
    found = OPENING.match("\n".join(r[0] for r in lines))
    if not found:
        raise ValueError(f"{path} is neither a JSON array nor an object")
    return "records" if found[1] else {"[": "columns", "{": "rows_by_name"}.get(found[2], "lines")


def _rows_by_name(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of an object of objects, put together by row name, in the order of the first mention."""
    as_maps = StructType([StructField(f.name, MapType(StringType(), f.dataType), True) for f in schema])
    doc = spark.read.schema(as_maps).option("multiLine", True).option("mode", "FAILFAST").json(path)
    doc = doc.select("*", F.col("_metadata.file_path").alias("_file"))
    cells = None
    for field in schema:
        part = doc.select("_file", F.posexplode(field.name).alias("_row", "_name", "_value")).select(
            "_file", "_row", "_name",
            *[F.col("_value").alias(f.name) if f is field else F.lit(None).cast(f.dataType).alias(f.name) for f in schema],
        )
        cells = part if cells is None else cells.union(part)
    # The few tasks that parse the document pass cells on as they read them; grouping them there, before
    # the shuffle, would sort a whole column in one task and save nothing, as each cell comes once.
    return cells.repartition("_file", "_name").groupBy("_file", "_name").agg(
        F.min("_row").alias("_row"), *[F.first(f.name, ignorenulls=True).alias(f.name) for f in schema]
    )


def read_json_document(
    spark: SparkSession, path: str, schema: StructType, shape: str | None = None
) -> DataFrame:
    """Read the document with the declared ``schema``; fields are matched by name.

    Records come out in document order with ``_ord``. A whole document is parsed by one task
    (JSON cannot be split), so the rows are spread over the cluster right after parsing.
    """
    shape = shape or json_document_shape(spark, path)
    if shape == "lines":
        df = spark.read.schema(schema).option("mode", "FAILFAST").json(path)
        return order_text_rows(df, len(df.inputFiles()))
    if shape == "records":
        df = spark.read.schema(schema).option("multiLine", True).option("mode", "FAILFAST").json(path)
        return order_text_rows(df, len(df.inputFiles()))
    if shape == "rows_by_name":
        return _numbered(_rows_by_name(spark, path, schema), schema)
    if shape != "columns":
        raise ValueError(f"unknown shape {shape!r}")
    as_columns = StructType([StructField(f.name, ArrayType(f.dataType), True) for f in schema])
    doc = spark.read.schema(as_columns).option("multiLine", True).option("mode", "FAILFAST").json(path)
    zipped = F.arrays_zip(*[F.col(f.name) for f in schema])
    rows = doc.select(
        F.col("_metadata.file_path").alias("_file"), F.posexplode(zipped).alias("_row", "r")
    )
    out = rows.select(*[F.col(f"r.{f.name}").alias(f.name) for f in schema], "_row", "_file")
    return _numbered(out.repartition(spark.sparkContext.defaultParallelism), schema)


def _numbered(rows: DataFrame, schema: StructType) -> DataFrame:
    """The rows with ``_ord`` from their file's rank by path and their place in it."""
    files = rows.select("_file").distinct()
    ranked = files.select("_file", (F.row_number().over(Window.orderBy("_file")) - 1).cast("long").alias("_rank"))
    return rows.join(ranked, "_file").select(
        *[f.name for f in schema], (F.shiftleft(F.col("_rank"), 40) + F.col("_row")).alias(ORD)
    )
