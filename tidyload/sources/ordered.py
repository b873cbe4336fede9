"""Source order: the position of every row in its source, captured at the scan.

"Keep the first row" and "number keys by first appearance" depend on row order, which a
distributed DataFrame does not have. The position is therefore captured once, when a source is
read, as one ``bigint`` column ``_ord``: the rank of the row's file among the source's files
(sorted by path) in the upper bits and the row's position inside its file in the lower 40 bits.
Comparing ``_ord`` compares (file path, row position). A long keeps every later aggregate on the
fast hash-aggregate path, where a struct would force sort-based aggregation.

* Parquet: ``_metadata.row_index`` is the row's position in its file.
* CSV and JSON: readers have no row index, so rows are numbered inside each file split by
  ``monotonically_increasing_id`` (consecutive within a task), and each split is offset by the
  row count of the earlier splits of its file, a small table of one row per split.

The table of files has one row per file that the driver listed for planning. It is broadcast while
there are few enough; a larger one, like the table of splits, is joined as adaptive execution sees fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ORD = "_ord"
ROW_BITS = 40
#: Up to this many files, their paths (some 20 MB) are sent to every executor.
MOST_BROADCAST_FILES = 100_000


def _with_file_rank(
    base: DataFrame, cols: list[str], files: int, keep_position: bool = False
) -> DataFrame:
    """``base`` carries ``_file`` and ``_row``; returns ``cols`` plus ``_ord``.

    With ``keep_position`` the readable position is kept too, as ``_source_file`` (path) and
    ``_source_row`` (row in the file); Parquet's dictionary encoding stores the repeated
    path almost for free.
    """
    extra = (
        [F.col("_file").alias("_source_file"), F.col("_row").cast("long").alias("_source_row")]
        if keep_position
        else []
    )
    if files <= 1:
        return base.select(*cols, F.col("_row").cast("long").alias(ORD), *extra)
    # One row per file; a window without partitioning is fine on a table this size.
    ranked = base.select("_file").distinct().select(
        "_file", (F.row_number().over(Window.orderBy("_file")) - 1).cast("long").alias("_file_rank")
    )
    if files <= MOST_BROADCAST_FILES:
        ranked = F.broadcast(ranked)
    return base.join(ranked, "_file").select(
        *cols, (F.shiftleft(F.col("_file_rank"), ROW_BITS) + F.col("_row")).alias(ORD), *extra
    )


def read_parquet_ordered(
    spark: SparkSession, path: str | list[str], keep_position: bool = False
) -> DataFrame:
    """Read Parquet and add ``_ord`` from the file path and the row index inside the file."""
    paths = [path] if isinstance(path, str) else list(path)
    raw = spark.read.parquet(*paths)
    cols = [c for c in raw.columns if c != ORD]
    base = raw.select(
        *cols,
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    return _with_file_rank(base, cols, files=len(raw.inputFiles()), keep_position=keep_position)


def order_text_rows(df: DataFrame, files: int) -> DataFrame:
    """Add ``_ord`` to a CSV or JSON scan, whose readers expose no row index.

    Inside one task rows of a file split come in file order with consecutive
    ``monotonically_increasing_id`` values, so ``id - min(id of the split)`` is the row's
    position in its split; adding the row count of the file's earlier splits gives its
    position in the file.
    """
    cols = [c for c in df.columns if c != ORD]
    base = df.select(
        *cols,
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    splits = base.groupBy("_file", "_block").agg(
        F.min("_mono").alias("_first_mono"), F.count(F.lit(1)).alias("_rows")
    )
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = splits.withColumn(
        "_offset", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).cast("long")
    )
    rows = base.join(splits, ["_file", "_block"]).withColumn(
        "_row", F.col("_offset") + F.col("_mono") - F.col("_first_mono")
    )
    return _with_file_rank(rows.select(*cols, "_file", "_row"), cols, files)


def data_columns(df: DataFrame) -> list[str]:
    """The columns of ``df`` without the internal ones (names starting with an underscore)."""
    return [c for c in df.columns if not c.startswith("_")]
