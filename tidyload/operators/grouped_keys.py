"""A key registry stored in groups of keys, so that a small batch reads only the groups it needs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

GROUP = "key_group"


def key_group(key: str | Column, groups: int) -> Column:
    """The group of a natural key, from 0 to ``groups`` - 1."""
    return F.pmod(F.xxhash64(key), F.lit(groups)).cast("int")


def write_grouped(registry: DataFrame, path: str, groups: int = 1024) -> None:
    """Write the registry to a new folder, one sub-folder for each entity and group of keys."""
    grouped = registry.withColumn(GROUP, key_group("natural_key", groups))
    grouped.repartition("entity", GROUP).sortWithinPartitions("entity", GROUP, "natural_key").write.partitionBy("entity", GROUP).parquet(path)


def lookup_ids(batch: DataFrame, key: str, path: str, entity: str, groups: int = 1024) -> DataFrame:
    """natural_key, surrogate_id of the keys of ``batch`` that the grouped registry holds.

    The driver learns which groups occur, at most ``groups`` numbers, and Spark lists and reads only their
    files. ``groups`` must be what the registry was written with. Null keys have no id.
    """
    keys = batch.where(F.col(key).isNotNull()).select(F.col(key).alias("natural_key"))
    wanted = [r[0] for r in keys.select(key_group("natural_key", groups)).distinct().collect()]
    schema = StructType.fromDDL(f"natural_key string, surrogate_id bigint, entity string, {GROUP} int")
    stored = batch.sparkSession.read.schema(schema).parquet(path)
    read = stored.where((F.col("entity") == entity) & F.col(GROUP).isin(wanted)).select("natural_key", "surrogate_id")
    return read.join(keys, "natural_key", "left_semi")
