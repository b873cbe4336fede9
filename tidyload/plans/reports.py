"""Audits and reports over the staged sources, the key registry and the warehouse.

Every report is a handful of aggregations and semi/anti joins; per-table results are unioned
so one job profiles all tables. Nothing is collected except single-row totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyload.functions.timestamps import parse_timestamp, wall_clock_seconds
from tidyload.operators import dedup, profiling
from tidyload.operators.ranges import sampled_ranges
from tidyload.plans.etl import REGISTRY, DailyEtl, run_concurrently, without_internal
from tidyload.plans.jobs import daily_run
from tidyload.plans.spec import ENTITY_SOURCES, ORDER_TIMESTAMPS, SOURCE_TABLES
from tidyload.plans.transform import integer_value
from tidyload.sources.ordered import ORD, data_columns

# Foreign-key links between the sources: (child table, child column, parent table, parent column).
LINKS = (
    ("src_orders", "customer_id", "src_customers", "customer_id"),
    ("src_order_items", "order_id", "src_orders", "order_id"),
    ("src_order_items", "product_id", "src_products", "product_id"),
    ("src_order_items", "seller_id", "src_sellers", "seller_id"),
    ("src_order_payments", "order_id", "src_orders", "order_id"),
    ("src_order_reviews", "order_id", "src_orders", "order_id"),
)

# Natural key of each source for duplicate reports (whole row for payments).
NATURAL_KEYS = {
    "src_customers": ["customer_id"],
    "src_orders": ["order_id", "customer_id"],
    "src_order_items": ["order_id", "order_item_id"],
    "src_order_payments": None,
    "src_order_reviews": ["review_id"],
    "src_products": ["product_id"],
    "src_sellers": ["seller_id"],
    "src_geolocation": ["geolocation_zip_code_prefix"],
}


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _keyed(df: DataFrame, table: str) -> DataFrame:
    """The staged table with the postal prefix read as an integer, as the transform keys it."""
    if table == "src_geolocation":
        return df.withColumn("geolocation_zip_code_prefix", integer_value("geolocation_zip_code_prefix"))
    return df


def _parent_keys(etl: DailyEtl, table: str, column: str) -> DataFrame:
    return (
        etl.staged(table)
        .select(F.col(column).alias("_pk"))
        .where("_pk IS NOT NULL")
        .distinct()
        .withColumn("_hit", F.lit(True))
    )


def _any_missing(df: DataFrame, cols: list[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
        if dict(df.dtypes)[c] in ("double", "float"):
            cond = cond | F.isnan(c)
    return cond


def data_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, exact repeats, repeated keys, incomplete rows and orphans per staged source."""
    etl = daily_run(spark, source_dir, "quality", tables=SOURCE_TABLES, staging="view")
    counts = ("rows", "duplicate_rows", "repeated_key_rows", "incomplete_rows", "orphan_rows")
    parts = []
    for t in SOURCE_TABLES:
        df = without_internal(etl.staged(t))
        cols = data_columns(df)
        # Equal rows are counted first; what is left is grouped by key, so no row is sent twice.
        distinct = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).withColumn("_missing", _any_missing(df, cols))
        by_key = _keyed(distinct, t).groupBy(*(NATURAL_KEYS[t] or cols)).agg(
            F.sum("_n").alias("_rows"),
            F.sum(F.col("_n") - 1).alias("_repeats"),
            F.sum(F.when(F.col("_missing"), F.col("_n")).otherwise(0)).alias("_incomplete"),
        )
        found = (F.sum("_rows"), F.sum("_repeats"), F.sum(F.col("_rows") - 1), F.sum("_incomplete"), F.lit(0))
        parts.append(by_key.agg(*[f.alias(c) for c, f in zip(counts, found)]).withColumn("table_name", F.lit(t)))
        links = [(c, pt, pc) for ct, c, pt, pc in LINKS if ct == t]
        if links:
            # The parents are looked up once per combination of keys.
            children = df.groupBy(*[c for c, _, _ in links]).agg(F.count(F.lit(1)).alias("_n"))
            orphan = F.lit(False)
            for i, (c, pt, pc) in enumerate(links):
                parent = _parent_keys(etl, pt, pc).withColumnRenamed("_hit", f"_hit{i}")
                children = children.join(parent, children[c] == parent["_pk"], "left").drop("_pk")
                orphan = orphan | F.col(f"_hit{i}").isNull()
            orphans = children.agg(F.sum(F.when(orphan, F.col("_n")).otherwise(0)).alias("orphan_rows"))
            parts.append(orphans.select(*[F.lit(0).alias(c) for c in counts[:-1]], "orphan_rows", F.lit(t).alias("table_name")))
    totals = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in counts]
    return _union(parts).groupBy("table_name").agg(*totals)


def referential_integrity_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per foreign-key link: child rows, rows without a parent and distinct missing keys."""
    etl = daily_run(spark, source_dir, "integrity", tables=SOURCE_TABLES[:7], staging="view")
    parts = []
    for ct, c, pt, pc in LINKS:
        child = etl.staged(ct).select(F.col(c).alias("_k"))
        pk = _parent_keys(etl, pt, pc)
        flagged = child.join(pk, child["_k"] == pk["_pk"], "left")
        missing = F.col("_hit").isNull()
        parts.append(
            flagged.agg(
                F.count(F.lit(1)).alias("child_rows"),
                F.count_if(missing).alias("missing_rows"),
                F.count_distinct(F.when(missing, F.col("_k"))).alias("missing_keys"),
            ).select(
                F.lit(ct).alias("child_table"),
                F.lit(c).alias("child_column"),
                F.lit(pt).alias("parent_table"),
                F.col("child_rows").cast("long"),
                F.col("missing_rows").cast("long"),
                F.col("missing_keys").cast("long"),
            )
        )
    return _union(parts)


def duplicate_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every natural key held by two or more staged rows, with its number of distinct versions."""
    etl = daily_run(spark, source_dir, "dup-keys", tables=SOURCE_TABLES, staging="view")
    keys = {
        "src_customers": F.col("customer_id"),
        "src_orders": F.col("order_id"),
        "src_order_items": F.concat_ws("|", F.col("order_id"), F.col("order_item_id").cast("string")),
        "src_products": F.col("product_id"),
        "src_sellers": F.col("seller_id"),
        "src_order_reviews": F.col("review_id"),
        "src_geolocation": integer_value("geolocation_zip_code_prefix").cast("string"),
    }
    parts = []
    for t, key in keys.items():
        df = without_internal(etl.staged(t))
        if t == "src_order_items":
            key = F.when(
                F.col("order_id").isNotNull() & F.col("order_item_id").isNotNull(), key
            )
        keyed = df.withColumn("key_value", key)
        # Only rows of repeated keys are compared as a whole.
        repeated = keyed.groupBy(F.col("key_value").alias("_k")).agg(F.count(F.lit(1)).alias("row_count")).where("row_count >= 2")
        versions = keyed.join(repeated, F.col("key_value").eqNullSafe(F.col("_k"))).select(*keyed.columns, "row_count").distinct()
        grouped = versions.groupBy("key_value", "row_count").agg(F.count(F.lit(1)).alias("version_count"))
        parts.append(
            grouped.select(
                F.lit(t).alias("table_name"),
                "key_value",
                F.col("row_count").cast("long"),
                F.col("version_count").cast("long"),
            )
        )
    return _union(parts)


def key_registry_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per entity of the stored registry: size, distinct and reused ids, absent keys, max id."""
    etl = daily_run(
        spark, source_dir, "registry-audit", with_registry=True,
        tables=tuple(t for t, _ in ENTITY_SOURCES.values()), staging="view",
    )
    reg = etl.registry.read(REGISTRY)
    present = _union(
        [
            etl.staged(t).select(F.lit(e).alias("entity"), F.col(c).alias("natural_key"))
            for e, (t, c) in ENTITY_SOURCES.items()
        ]
    ).where("natural_key IS NOT NULL").distinct().withColumn("_present", F.lit(True))
    flagged = reg.join(present, ["entity", "natural_key"], "left")
    per_id = reg.groupBy("entity", "surrogate_id").agg(
        F.count_distinct("natural_key").alias("_holders")
    )
    reused = per_id.groupBy("entity").agg(
        F.count_if(F.col("_holders") >= 2).alias("reused_ids"),
        F.count(F.lit(1)).alias("distinct_ids"),
    )
    base = flagged.groupBy("entity").agg(
        F.count(F.lit(1)).alias("keys"),
        F.count_if(F.col("_present").isNull()).alias("absent_keys"),
        F.max("surrogate_id").alias("max_id"),
    )
    return base.join(reused, "entity").select(
        "entity",
        F.col("keys").cast("long"),
        F.col("distinct_ids").cast("long"),
        F.col("reused_ids").cast("long"),
        F.col("absent_keys").cast("long"),
        F.col("max_id").cast("long"),
    )


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per purchase month: orders, orders landing over a day after purchase, and largest lag."""
    etl = daily_run(spark, source_dir, "late", staging="view")
    first = dedup.dedup_first(etl.staged("src_orders"), ["order_id"], ["ingest_ts", ORD])
    purchase = parse_timestamp("order_purchase_timestamp")
    lag_hours = wall_clock_seconds(F.col("_purchase"), F.col("ingest_ts")).cast("double") / 3600
    with_lag = first.select(
        F.date_format(purchase, "yyyy-MM").alias("purchase_month"),
        purchase.alias("_purchase"),
        "ingest_ts",
    ).withColumn("_lag", lag_hours)
    return with_lag.groupBy("purchase_month").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.count_if(F.col("_lag") > 24).cast("long").alias("late_orders"),
        F.max("_lag").cast("double").alias("max_lag_hours"),
    )


def reconcile_warehouse_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order keys in both the sources and the warehouse, in the sources only, or warehouse only.

    Source keys are limited to orders that had arrived by the warehouse's last load.
    """
    etl = daily_run(spark, source_dir, "reconcile", with_registry=True, with_warehouse=True, staging="view")
    dw = etl.warehouse.read("orders")
    last_load = dw.agg(F.max("loaded_at")).collect()[0][0]
    staged = etl.staged("src_orders")
    firsts = staged.groupBy("order_id").agg(F.min("ingest_ts").alias("_first"))
    # The wall-clock value goes back into Spark as text, so no time zone can shift it.
    cutoff = F.lit(last_load.isoformat(sep=" ") if last_load else None).cast(dict(staged.dtypes)["ingest_ts"])
    src = firsts.where(F.col("_first") <= cutoff)
    src = src.select(F.col("order_id").alias("k"), F.lit(1).alias("s"), F.lit(0).alias("w"))
    reg = etl.registry.read(REGISTRY).where(F.col("entity") == "order")
    wh = reg.join(dw.select(F.col("order_id").alias("surrogate_id")), "surrogate_id", "left_semi")
    wh = wh.select(F.col("natural_key").alias("k"), F.lit(0).alias("s"), F.lit(1).alias("w"))
    flags = src.unionByName(wh).groupBy("k").agg(F.max("s").alias("s"), F.max("w").alias("w"))
    cat = (
        F.when((F.col("s") == 1) & (F.col("w") == 1), "in_both")
        .when(F.col("s") == 1, "missing_in_warehouse")
        .otherwise("only_in_warehouse")
    )
    counts = flags.groupBy(cat.alias("category")).agg(F.count(F.lit(1)).alias("orders"))
    names = spark.createDataFrame(
        [("in_both",), ("missing_in_warehouse",), ("only_in_warehouse",)], "category string"
    )
    return names.join(counts, "category", "left").select(
        "category", F.coalesce("orders", F.lit(0)).cast("long").alias("orders")
    )


def schema_drift_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrival dates whose own timestamp vote would disagree with the whole table's vote."""
    etl = daily_run(spark, source_dir, "drift", staging="view")
    staged = etl.staged("src_orders")
    aggs = [F.count(F.lit(1)).alias("rows")] + [
        F.count(parse_timestamp(c)).alias(f"_p{i}") for i, c in enumerate(ORDER_TIMESTAMPS)
    ]
    daily = staged.groupBy(F.to_date("ingest_ts").alias("ingest_date")).agg(*aggs)
    whole = staged.agg(*aggs).collect()[0]
    stacked = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"_p{i}").alias("parsed"),
                F.lit(whole["rows"] > 0 and 2 * whole[f"_p{i}"] >= whole["rows"]).alias("_whole"),
            )
            for i, c in enumerate(ORDER_TIMESTAMPS)
        ]
    )
    votes = daily.select("ingest_date", "rows", F.inline(stacked)).withColumn(
        "is_timestamp", (F.col("rows") > 0) & (2 * F.col("parsed") >= F.col("rows"))
    )
    return votes.where(F.col("is_timestamp") != F.col("_whole")).select(
        "column_name",
        "ingest_date",
        F.col("rows").cast("long"),
        F.col("parsed").cast("long"),
        "is_timestamp",
    )


def conflicting_order_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders that keep two or more customer ids after keeping the first row per pair."""
    etl = daily_run(spark, source_dir, "conflicts", staging="view")
    first = dedup.dedup_first(etl.staged("src_orders"), ["order_id", "customer_id"])
    # After keep-first each (order, customer) pair is one row, so rows per order count the
    # distinct customer ids, a null customer included.
    return (
        first.groupBy("order_id")
        .agg(F.count(F.lit(1)).cast("long").alias("customer_count"))
        .where("customer_count >= 2")
    )


def validate_source_schemas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each source's columns and types with the declared schema; stage passing tables."""
    from tidyload.plans.spec import declared_schema

    etl = daily_run(spark, source_dir, "validate")
    rows = []
    passing = []
    for t in SOURCE_TABLES:
        declared = declared_schema(t)
        found = spark.read.parquet(etl.sources[t]).schema
        exp = {f.name: f.dataType.simpleString() for f in declared}
        got = {f.name: f.dataType.simpleString() for f in found}
        names = [f.name for f in declared] + [f.name for f in found if f.name not in exp]
        ok_all = True
        for n in names:
            ok = exp.get(n) is not None and exp.get(n) == got.get(n)
            ok_all &= ok
            rows.append((t, n, exp.get(n), got.get(n), ok))
        if ok_all:
            passing.append(t)
    etl.stage(passing)
    return spark.createDataFrame(
        rows, "table_name string, column_name string, expected_type string, found_type string, ok boolean"
    )


# ============================================================================ estimates
DISTINCT_KEYS = {
    "src_customers": ["customer_id"],
    "src_orders": ["order_id"],
    "src_order_items": ["order_id", "order_item_id"],
    "src_order_payments": ["order_id"],
    "src_order_reviews": ["review_id"],
    "src_products": ["product_id"],
    "src_sellers": ["seller_id"],
    "src_geolocation": ["geolocation_zip_code_prefix"],
}


def approx_distinct_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct natural keys per staged table (HyperLogLog++, about 0.5% error)."""
    etl = daily_run(spark, source_dir, "approx-keys", staging="view")
    keys = _union([profiling.key_texts(etl.staged(t), t, k) for t, k in DISTINCT_KEYS.items()])
    return profiling.approx_distinct(keys, rsd=0.005)


def approx_heavy_hitter_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sellers holding at least about 1% of all order lines, with their share."""
    etl = daily_run(spark, source_dir, "heavy", staging="view")
    hh = profiling.heavy_hitters(etl.staged("src_order_items"), "seller_id", 0.0095)
    return hh.select("seller_id", F.col("share").alias("approx_share"))


def approx_price_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of order-line prices (rank error n / 100000)."""
    etl = daily_run(spark, source_dir, "quantiles", staging="view")
    return profiling.quantiles(etl.staged("src_order_items"), "price", [0.5, 0.9, 0.99])


def approx_column_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per staged column: exact null count and approximate distinct count (about 1% error)."""
    etl = daily_run(spark, source_dir, "cardinality", staging="view")
    values = _union([profiling.column_values(without_internal(etl.staged(t)), t) for t in SOURCE_TABLES])
    return profiling.column_cardinality(values, rsd=0.01)


__all__ = [
    "approx_column_cardinality",
    "approx_distinct_keys",
    "approx_heavy_hitter_keys",
    "approx_price_quantiles",
    "conflicting_order_keys",
    "data_quality_report",
    "duplicate_key_report",
    "key_registry_audit",
    "late_arrival_report",
    "reconcile_warehouse_orders",
    "referential_integrity_audit",
    "schema_drift_check",
    "validate_source_schemas",
]


def staged_column_counts(etl: DailyEtl) -> DataFrame:
    """Stage every source of ``etl`` and count rows, nulls and distinct values of each staged column."""
    etl.stage()
    return profiling.exact_column_counts({t: without_internal(etl.staged(t)) for t in SOURCE_TABLES})


def dropped_row_causes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per table and column, the cleaned rows that are dropped because it is missing, unreadable or orphaned."""
    etl = daily_run(spark, source_dir, "drop-causes", tables=SOURCE_TABLES)
    run_concurrently(etl.key_map, ENTITY_SOURCES)
    return _union([profiling.missing_causes(df, t) for t, df in zip(SOURCE_TABLES, run_concurrently(etl.cleaned, SOURCE_TABLES))])


def balanced_read_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ranges of each staged table's first column that a parallel read can take as its parts."""
    etl = daily_run(spark, source_dir, "read-ranges", staging="view")

    def rows(table: str) -> list[tuple]:
        staged = etl.staged(table)
        ranges = sampled_ranges(staged, data_columns(staged)[0])
        return [(table, i, r.lower, r.upper, r.nulls) for i, r in enumerate(ranges, 1)]

    columns = "table_name string, range_number bigint, lower_key string, upper_key string, null_keys boolean"
    return spark.createDataFrame([r for found in run_concurrently(rows, SOURCE_TABLES) for r in found], columns)
