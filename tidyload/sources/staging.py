"""Staging: land a source with missing-value tokens nulled and its source order recorded.

Staging is written once per run and read by every later step, so the tokens are nulled and
``_ord`` is fixed exactly once. Row and token counts are gathered with ``DataFrame.observe``
during the write itself, so reporting them costs no second pass over the data.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidyload.functions.text import is_null_token, null_tokens
from tidyload.session import COMPRESSION
from tidyload.sources.ordered import ORD


@dataclass(frozen=True)
class StageResult:
    table_name: str
    path: str
    rows_staged: int
    tokens_nulled: int


def string_columns(df: DataFrame) -> list[str]:
    """Data columns of string type (internal columns, named with a leading underscore, excluded)."""
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, StringType) and not f.name.startswith("_")
    ]


def nulled_tokens_frame(df: DataFrame) -> tuple[DataFrame, F.Column]:
    """``df`` with tokens nulled in its string columns, and an expression counting them per row.

    The count expression is evaluated against the original ``df``.
    """
    strings = set(string_columns(df))
    hits = [F.coalesce(is_null_token(c).cast("int"), F.lit(0)) for c in df.columns if c in strings]
    count = reduce(lambda a, b: a + b, hits, F.lit(0))
    cleaned = [null_tokens(c).alias(c) if c in strings else F.col(c) for c in df.columns]
    return df.select(*cleaned), count


def staged_view(df: DataFrame) -> DataFrame:
    """``df`` (with ``_ord``) with tokens nulled, as a lazy plan instead of a written table."""
    strings = set(string_columns(df))
    return df.select(*[null_tokens(c).alias(c) if c in strings else F.col(c) for c in df.columns])


def stage_table(df: DataFrame, path: str, table_name: str) -> StageResult:
    """Write ``df`` (with ``_ord``) to ``path`` with tokens nulled, replacing what was there."""
    strings = set(string_columns(df))
    hits = [F.coalesce(is_null_token(c).cast("int"), F.lit(0)) for c in df.columns if c in strings]
    per_row = reduce(lambda a, b: a + b, hits, F.lit(0))
    obs = Observation(f"stage_{table_name}")
    counted = df.observe(
        obs,
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(per_row), F.lit(0)).cast("long").alias("tokens"),
    )
    staged = counted.select(
        *[null_tokens(c).alias(c) if c in strings else F.col(c) for c in df.columns]
    )
    staged.write.mode("overwrite").parquet(path, compression=COMPRESSION)
    metrics = obs.get
    return StageResult(table_name, path, int(metrics["rows"]), int(metrics["tokens"]))


def read_staged(spark: SparkSession, path: str) -> DataFrame:
    """A staged table: the source columns plus ``_ord``."""
    df = spark.read.parquet(path)
    if ORD not in df.columns:
        raise ValueError(f"{path} is not a staged table: it has no {ORD} column")
    return df


def stage_report(spark: SparkSession, results: list[StageResult]) -> DataFrame:
    """One row per staged table: table_name, rows_staged, tokens_nulled."""
    return spark.createDataFrame(
        [(r.table_name, r.rows_staged, r.tokens_nulled) for r in results],
        "table_name string, rows_staged bigint, tokens_nulled bigint",
    )
