"""Surrogate keys: dense numbering by first appearance, registries and key replacement.

Numbering keys 0..n-1 in order of first appearance needs a global rank, and a window without
partitioning would put every key into one task. Instead each key's first ``_ord`` is found
with a map-side-combined aggregation, keys are bucketed by ranges of that ordinal
(``_first >> 20``: at most about a million keys per bucket), the small table of bucket counts
is prefix-summed, and ``row_number`` runs inside each bucket. The rank of a key is its bucket's
offset plus its position in the bucket, which equals the global rank because buckets are an
order-preserving function of the ordinal.

Natural keys are mostly hashes written out as 32 hexadecimal digits, and they make up most of the
bytes that the lookups shuffle. They are shuffled packed, in half the bytes; see ``packed_key``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from tidyload.sources.ordered import ORD

BUCKET_BITS = 20
#: Stands for a null key where packed keys are compared by plain equality; no key is packed to it.
NO_KEY = b"\xff" * 17


def packed_key(key: Column | str) -> Column:
    """A text key as bytes: 16 for 32 lower-case hexadecimal digits, about the text's own for any other.

    Different keys stay different: only hashes take 16 bytes, since longer texts get a zero byte at the end.
    A null stays null. ``unpacked_key`` gives the text back.
    """
    key = F.col(key) if isinstance(key, str) else key
    text = key.cast("binary")
    return (
        F.when(key.rlike(r"^[0-9a-f]{32}\z"), F.unhex(key))
        .when(F.octet_length(key) < 16, text)
        .otherwise(F.concat(text, F.lit(b"\0")))
    )


def unpacked_key(packed: Column | str) -> Column:
    """The text that ``packed_key`` packed."""
    packed = F.col(packed) if isinstance(packed, str) else packed
    size = F.octet_length(packed)
    return (
        F.when(size == 16, F.lower(F.hex(packed)))
        .when(size < 16, packed.cast("string"))
        .otherwise(F.substring(packed, F.lit(1), size - 1).cast("string"))
    )


def with_packed_keys(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """``df`` with the text keys in ``columns`` packed, for ``apply_key_map`` to look up."""
    packed = {c for c in columns if df.schema[c].dataType == StringType()}
    return df.select(*[packed_key(c).alias(c) if c in packed else F.col(c) for c in df.columns])


def number_rows(
    df: DataFrame,
    order_col: str,
    id_col: str,
    start: F.Column | int = 0,
    tie_breakers: tuple[str, ...] = (),
    bucket_bits: int = BUCKET_BITS,
    bucket: F.Column | None = None,
) -> DataFrame:
    """Add ``id_col`` = start + the 0-based rank of each row by ``order_col`` (a long).

    Ties on ``order_col`` are broken by ``tie_breakers``. Rows are bucketed by
    ``order_col >> bucket_bits`` (or by ``bucket``, any expression whose order agrees with the
    row order); the bucket counts (one row per bucket) give each bucket its offset and
    ``row_number`` runs inside each bucket only.
    """
    key = bucket if bucket is not None else F.shiftright(F.col(order_col), bucket_bits)
    b = df.withColumn("_bucket", key)
    counts = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row per bucket: small enough for an unpartitioned window.
    offsets = counts.select(
        "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("long").alias("_offset")
    )
    in_bucket = Window.partitionBy("_bucket").orderBy(order_col, *tie_breakers)
    start_col = start if isinstance(start, F.Column) else F.lit(start)
    return (
        b.join(offsets, "_bucket")
        .withColumn(
            id_col,
            (start_col + F.col("_offset") + F.row_number().over(in_bucket) - 1).cast("long"),
        )
        .drop("_bucket", "_offset")
    )


def first_appearance(df: DataFrame, key: str, order_by: str = ORD) -> DataFrame:
    """One row per distinct value of ``key``: natural_key and _first (its smallest ordinal)."""
    return df.groupBy(F.col(key).alias("natural_key")).agg(F.min(order_by).alias("_first"))


def build_key_map(df: DataFrame, key: str, order_by: str = ORD, start: int = 0) -> DataFrame:
    """natural_key -> surrogate_id, numbering distinct keys by first appearance from ``start``."""
    packed = df.schema[key].dataType == StringType()
    rows = with_packed_keys(df.select(key, order_by), [key])
    numbered = number_rows(first_appearance(rows, key, order_by), "_first", "surrogate_id", start)
    natural = unpacked_key("natural_key") if packed else F.col("natural_key")
    return numbered.select(natural.alias("natural_key"), "surrogate_id", "_first")


def extend_key_map(
    registry: DataFrame, today: DataFrame, entity: str | None = None
) -> DataFrame:
    """Extend a registry with today's new keys, keeping every id handed out before.

    ``registry`` has entity, natural_key, surrogate_id; ``today`` has entity, natural_key and
    _first (an ordinal of the key today; of several the smallest counts). A new key gets its entity's largest registered id
    (or -1) plus its 1-based rank of first appearance among that entity's new keys. Output:
    entity, natural_key, surrogate_id, is_new, _first (null for keys absent today).
    """
    if entity is not None:
        registry = registry.where(F.col("entity") == entity)
        today = today.where(F.col("entity") == entity)
    # A registry holds one row per (entity, natural_key), so it is used as it is, without a
    # de-duplicating shuffle of every key ever registered.
    reg = registry.select("entity", "natural_key", "surrogate_id")
    key = F.coalesce(packed_key("natural_key"), F.lit(NO_KEY)).alias("_key")
    # Grouped and matched by the same columns, today's keys are shuffled once for both.
    today = today.select("entity", key, "_first").groupBy("entity", "_key").agg(F.min("_first").alias("_first"))
    new = today.join(reg.select("entity", key), ["entity", "_key"], "left_anti")
    # One row per entity: a handful of rows, safe to broadcast.
    maxima = reg.groupBy("entity").agg(F.max("surrogate_id").alias("_max"))
    new = new.join(F.broadcast(maxima), "entity", "left").withColumn(
        "_start", F.coalesce(F.col("_max"), F.lit(-1)) + 1
    )
    # Rank new keys inside each entity: bucket by (entity, ordinal range).
    b = new.withColumn("_bucket", F.shiftright(F.col("_first"), BUCKET_BITS))
    counts = b.groupBy("entity", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("entity").orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        "entity", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    in_bucket = Window.partitionBy("entity", "_bucket").orderBy("_first")
    numbered = b.join(offsets, ["entity", "_bucket"]).select(
        "entity",
        unpacked_key(F.nullif("_key", F.lit(NO_KEY))).alias("natural_key"),
        (F.col("_start") + F.col("_offset") + F.row_number().over(in_bucket) - 1)
        .cast("long")
        .alias("surrogate_id"),
        F.lit(True).alias("is_new"),
        "_first",
    )
    kept = reg.withColumn("_key", key).join(today, ["entity", "_key"], "left")
    kept = kept.select(
        "entity", "natural_key", "surrogate_id", F.lit(False).alias("is_new"), "_first"
    )
    return kept.unionByName(numbered)


def apply_key_map(
    df: DataFrame, column: str, key_map: DataFrame, null_safe: bool = True
) -> DataFrame:
    """Replace ``column`` by the ``surrogate_id`` of its ``natural_key``; unknown keys become null.

    The map has one row per natural key, so the join never multiplies rows. Spark broadcasts
    the map when adaptive execution measures it small; otherwise it sort-merge joins. The join is
    a plain equality, so rows that are already dealt out by ``column`` (as after keeping the first
    row of each key) are not shuffled again. With ``null_safe`` a null takes the id of the map's null
    key, which is looked up on its own. The map holds texts; a ``column`` of packed keys is matched packed.
    """
    packed = df.schema[column].dataType == BinaryType() and key_map.schema["natural_key"].dataType == StringType()
    natural = packed_key("natural_key") if packed else F.col("natural_key")
    m = key_map.select(natural.alias("_nk"), F.col("surrogate_id").alias("_sid"))
    joined, sid = df.join(m, df[column] == m["_nk"], "left"), F.col("_sid")
    if null_safe:
        of_null = key_map.where("natural_key IS NULL").agg(F.max("surrogate_id").alias("_null_sid"))
        joined = joined.crossJoin(F.broadcast(of_null))  # one row
        sid = F.when(df[column].isNull(), F.col("_null_sid")).otherwise(sid)
    return joined.select(*[sid.alias(column) if c == column else df[c] for c in df.columns])


__all__ = [
    "apply_key_map",
    "build_key_map",
    "extend_key_map",
    "first_appearance",
    "number_rows",
    "packed_key",
    "unpacked_key",
    "with_packed_keys",
]
