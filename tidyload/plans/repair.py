"""Repairs of a standing warehouse: rows without parents, and a key registry that was never stored."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyload.functions.timestamps import parse_timestamp
from tidyload.operators.dedup import dedup_first
from tidyload.operators.incremental import delete_by_keys
from tidyload.plans.etl import REGISTRY, DailyEtl
from tidyload.plans.jobs import daily_run, standing_run
from tidyload.plans.spec import ENTITY_SOURCES, SPECS
from tidyload.session import new_run_dir
from tidyload.sources.table_store import TableStore

MISSING = "missing_parents"


# ============================================================================ orphans
def with_missing_parents(rows: DataFrame, links: Sequence[tuple[str, DataFrame, str, str]]) -> DataFrame:
    """``rows`` with ``missing_parents``: the names of the parents they lack, ascending, joined by commas.

    A link is (column, parent table, its key column, name). A row whose column is null lacks that parent.
    """
    names = []
    for i, (column, parent, key, name) in enumerate(sorted(links, key=lambda link: link[3])):
        held = parent.select(F.col(key).alias(f"_key{i}")).distinct()
        rows = rows.join(held, F.col(column) == F.col(f"_key{i}"), "left")
        names.append(F.when(F.col(f"_key{i}").isNull(), F.lit(name)))
    return rows.withColumn(MISSING, F.concat_ws(",", *names)).drop(*[f"_key{i}" for i in range(len(names))])


def quarantine_orphans(etl: DailyEtl, quarantine: TableStore) -> dict[str, DataFrame]:
    """Move the warehouse rows whose parents are missing to ``quarantine``; returns those moved, by source.

    Parents are cleared before their children, so what hangs on a removed row goes too. A table's removed
    rows are stored first, whole, and the table is then replaced all at once. Rows with the same
    parents share their fate, so the few removed ones tell which rows to leave out. A restarted run with
    the same id goes on where the first attempt stopped.
    """

    def clear(table: str) -> DataFrame | None:
        spec, commit = SPECS[table], f"{etl.run_id}/orphans/{table}"
        if not spec.parents:
            return None
        current = etl.warehouse.read(spec.target)
        if not quarantine.committed(spec.target, commit):
            links = [
                (column, etl.warehouse.read(SPECS[parent].target), key, SPECS[parent].export)
                for column, parent, key in spec.parents
            ]
            quarantine.append(spec.target, with_missing_parents(current, links).where(f"{MISSING} <> ''"), commit)
        removed = etl.spark.read.parquet(quarantine.commit_parts(spec.target)[commit])
        if not removed.isEmpty():
            columns = [column for column, _, _ in spec.parents]
            etl.warehouse.replace(spec.target, delete_by_keys(current, removed.select(*columns).distinct(), columns), commit)
        return removed

    return {table: removed for table, removed in etl.parents_first(clear).items() if removed is not None}


def quarantine_warehouse_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load today's rows into the filled warehouse, then move rows without parents out of it; one row for each."""
    home = new_run_dir(spark, "warehouse-orphans")
    etl = standing_run(spark, source_dir, home)
    etl.run()
    parts = []
    for table, removed in quarantine_orphans(etl, TableStore(spark, f"{home}/quarantine")).items():
        key = SPECS[table].identity or SPECS[table].load_key[0]
        parts.append(removed.select(F.lit(SPECS[table].export).alias("table_name"), F.col(key).cast("long").alias("row_key"), MISSING))
    return reduce(DataFrame.unionByName, parts)


# ============================================================================ registry
PRODUCT_NUMBERS = (
    "product_name_length", "product_description_length", "product_photos_qty", "product_weight_g",
    "product_length_cm", "product_height_cm", "product_width_cm",
)
ORDER_TIMES = ("order_purchase_timestamp", "order_approved_at", "order_estimated_delivery_date")


def match_unique(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Pairs of rows that agree in all ``on`` columns, where no other row of either side has these values.

    Rows with a null in one of the columns match nothing. The other columns of both sides need different names.
    """

    def unique(df: DataFrame) -> DataFrame:
        others = [c for c in df.columns if c not in on]
        found = df.na.drop(subset=list(on)).groupBy(*on).agg(F.count(F.lit(1)).alias("_n"), *[F.first(c).alias(c) for c in others])
        return found.where("_n = 1").drop("_n")

    return unique(left).join(unique(right), list(on)).drop(*on)


def undisputed_pairs(proposed: DataFrame) -> DataFrame:
    """The (entity, natural_key, surrogate_id) proposed more often than any other pair with one of its ids."""
    pairs = proposed.groupBy("entity", "natural_key", "surrogate_id").agg(F.count(F.lit(1)).alias("_votes"))
    for side in ("natural_key", "surrogate_id"):
        rivals = Window.partitionBy("entity", side).orderBy(F.desc("_votes"))
        pairs = pairs.select(
            "*",
            F.row_number().over(rivals).alias(f"_place_{side}"),
            F.coalesce(F.lead("_votes").over(rivals), F.lit(0)).alias(f"_next_{side}"),
        )
    won = [(F.col(f"_place_{side}") == 1) & (F.col("_votes") > F.col(f"_next_{side}")) for side in ("natural_key", "surrogate_id")]
    return pairs.where(won[0] & won[1]).select("entity", "natural_key", "surrogate_id")


def proposed_pairs(etl: DailyEtl, held: dict[str, DataFrame]) -> DataFrame:
    """Pairs of hashed and warehouse ids, one row for each row of the ``held`` tables that speaks for a pair.

    Orders are recognised by their times and products by their measures. Lines and reviews of a
    recognised order speak for the products, sellers and reviews that its source rows name.
    """
    orders = dedup_first(etl.staged("src_orders"), ["order_id"]).select(
        F.col("order_id").alias("_order"), F.col("customer_id").alias("_customer"), *[parse_timestamp(c).alias(c) for c in ORDER_TIMES]
    )
    matched = match_unique(held["dw_orders"].select("order_id", "customer_id", *ORDER_TIMES), orders, ORDER_TIMES)
    measures = [F.col(c).cast("double").alias(c) for c in PRODUCT_NUMBERS]
    products = dedup_first(etl.staged("src_products"), ["product_id"]).select(F.col("product_id").alias("_product"), *measures)
    matched_products = match_unique(held["dw_products"].select("product_id", *measures), products, PRODUCT_NUMBERS)

    order_ids = matched.select("order_id", "_order")
    first_lines = dedup_first(etl.staged("src_order_items"), ["order_id", "order_item_id"]).select(
        F.col("order_id").alias("_order"), "order_item_id", F.col("product_id").alias("_product"), F.col("seller_id").alias("_seller")
    )
    lines = held["dw_order_items"].select("order_id", "order_item_id", "product_id", "seller_id")
    lines = lines.join(order_ids, "order_id").join(first_lines, ["_order", "order_item_id"])
    source_reviews = etl.staged("src_order_reviews").select(F.col("order_id").alias("_order"), F.col("review_id").alias("_review"))
    reviews = held["dw_order_reviews"].select("order_id", "review_id").join(order_ids, "order_id").join(source_reviews.distinct(), "_order")

    def pair(df: DataFrame, entities: Sequence[str]) -> DataFrame:
        ids = [F.struct(F.lit(e).alias("entity"), F.col(f"_{e}").alias("natural_key"), F.col(f"{e}_id").cast("long").alias("surrogate_id")) for e in entities]
        return df.select(F.inline(F.array(*ids)))

    found = [(matched, ("order", "customer")), (matched_products, ("product",)), (lines, ("product", "seller")), (reviews, ("review",))]
    return reduce(DataFrame.unionByName, [pair(df, entities) for df, entities in found]).where(
        "natural_key IS NOT NULL AND surrogate_id IS NOT NULL"
    )


def recover_registry(etl: DailyEtl, held: dict[str, DataFrame], store: TableStore) -> tuple[DataFrame, DataFrame]:
    """Rebuild the key registry of the warehouse tables ``held`` and write it to ``store``.

    Returns the registry, ready for daily loads, and the warehouse ids (entity, surrogate_id) that are
    left without a natural key. Keys that their source table no longer has are not recovered.
    """
    known = reduce(
        DataFrame.unionByName,
        [etl.staged(source).select(F.lit(e).alias("entity"), F.col(key).alias("natural_key")) for e, (source, key) in ENTITY_SOURCES.items()],
    )
    proposed = proposed_pairs(etl, held).join(known, ["entity", "natural_key"], "left_semi")
    store.replace(REGISTRY, undisputed_pairs(proposed).withColumn("first_seen", etl.run_time_literal()))
    registry = store.read(REGISTRY)
    ids = [
        df.select(F.lit(e).alias("entity"), F.col(f"{e}_id").cast("long").alias("surrogate_id"))
        for df in held.values() for e in ENTITY_SOURCES if f"{e}_id" in df.columns
    ]
    left = reduce(DataFrame.unionByName, ids).distinct().join(registry, ["entity", "surrogate_id"], "left_anti")
    store.replace("ids_without_key", left)
    return registry, store.read("ids_without_key")


def recover_key_registry(spark: SparkSession, source_dir: str) -> DataFrame:
    """The pairs of hashed and warehouse ids that today's sources allow to recover; stored as a registry."""
    tables = ("src_orders", "src_order_items", "src_order_reviews", "src_customers", "src_products", "src_sellers")
    etl = daily_run(spark, source_dir, "recover-registry", tables=tables)
    held = {t: spark.read.parquet(f"{source_dir.rstrip('/')}/{t}.parquet") for t in ("dw_orders", "dw_products", "dw_order_items", "dw_order_reviews")}
    registry, _ = recover_registry(etl, held, TableStore(spark, f"{etl.workspace}/registry"))
    return registry.select("entity", "natural_key", "surrogate_id")
