"""Backfill: replay the daily orders load day by day to rebuild the warehouse.

Replaying hundreds of days as hundreds of runs would rescan the sources each day. The
replay is instead computed in one pass from what changes between days:

* Day d sees the order lines that arrived on or before d (calendar date of ``ingest_ts``)
  and every customer. Each day's transform keeps the first visible line of each
  (order, customer) pair by source order, maps ids, parses the four dates with the pinned
  schema (no vote, so a thin early day cannot change a column's type), cleans the status and
  drops incomplete rows.
* A pair's first visible line only changes on days when a line of that pair arrives, so the
  per-day state of a pair is a running minimum over its arrival days, pre-aggregated per
  (pair, day) before the window so a hot pair costs one row per day.
* An order is loaded on the first day one of its pairs yields a complete row; that day the
  load appends every complete pair of the order; later days skip the order (insert-only).
* Keys: order ids new to the registry are numbered after its largest id by (first arrival
  day, first source position), as each day's registry extension would; customers are all
  visible on the first day and are numbered by first appearance.

The extended registry is stored before the rebuilt warehouse table, as the daily load does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyload.functions.text import normalize_text
from tidyload.functions.timestamps import parse_timestamp
from tidyload.operators.keys import extend_key_map, first_appearance, number_rows
from tidyload.plans.etl import REGISTRY
from tidyload.plans.spec import ORDER_TIMESTAMPS
from tidyload.sources.ordered import ORD
from tidyload.sources.table_store import TableStore

PAIR = ["order_id", "customer_id"]


def _order_keys_by_arrival(staged: DataFrame, registry: DataFrame) -> DataFrame:
    """natural_key, surrogate_id for order keys, new keys numbered by (arrival day, position)."""
    reg = registry.where(F.col("entity") == "order").select("natural_key", "surrogate_id")
    firsts = (
        staged.groupBy(F.col("order_id").alias("natural_key"))
        .agg(F.min(F.struct("_day", ORD)).alias("_f"))
        .select("natural_key", F.col("_f._day").alias("_day"), F.col(f"_f.{ORD}").alias("_first"))
    )
    new = firsts.join(reg, "natural_key", "left_anti")
    top = reg.agg(F.max("surrogate_id")).collect()[0][0]
    start = (top if top is not None else -1) + 1
    numbered = number_rows(
        new, "_day", "surrogate_id", start, tie_breakers=("_first",),
        bucket=F.struct(F.col("_day"), F.shiftright(F.col("_first"), 20)),
    )
    return (
        reg.withColumn("is_new", F.lit(False))
        .unionByName(numbered.select("natural_key", "surrogate_id", F.lit(True).alias("is_new")))
    )


def backfill_orders_tables(
    spark: SparkSession,
    staged_orders: DataFrame,
    staged_customers: DataFrame,
    registry_store: TableStore,
    warehouse: TableStore,
    commit_id: str,
) -> DataFrame:
    """Rebuild the warehouse ``orders`` table from staged orders and customers."""
    orders = staged_orders.withColumn("_day", F.to_date("ingest_ts"))
    registry = registry_store.read(REGISTRY)

    order_keys = _order_keys_by_arrival(orders, registry)
    cust_today = first_appearance(staged_customers, "customer_id").select(
        F.lit("customer").alias("entity"), "natural_key", "_first"
    )
    customer_keys = extend_key_map(registry, cust_today, "customer")
    first_seen = dict(registry.dtypes).get("first_seen", "timestamp_ntz")
    new_keys = (
        order_keys.where("is_new").select(F.lit("order").alias("entity"), "natural_key", "surrogate_id")
        .unionByName(customer_keys.where("is_new").select("entity", "natural_key", "surrogate_id"))
        .withColumn("first_seen", F.current_timestamp().cast(first_seen))
    )
    registry_store.append(REGISTRY, new_keys, commit_id=f"{commit_id}/registry")
    reg = registry_store.read(REGISTRY)
    order_map = reg.where(F.col("entity") == "order").select(
        F.col("natural_key").alias("_onk"), F.col("surrogate_id").alias("_oid")
    )
    customer_map = reg.where(F.col("entity") == "customer").select(
        F.col("natural_key").alias("_cnk"), F.col("surrogate_id").alias("_cid")
    )

    # First visible line of each pair as of each day one of its lines arrives.
    row_cols = ["order_status", *ORDER_TIMESTAMPS, "ingest_ts"]
    per_day = orders.groupBy(*PAIR, "_day").agg(
        F.min(F.struct(F.col(ORD).alias("o"), *row_cols)).alias("_m")
    )
    running = Window.partitionBy(*PAIR).orderBy("_day").rowsBetween(Window.unboundedPreceding, 0)
    states = per_day.select(*PAIR, "_day", F.min("_m").over(running).alias("_r"))

    cleaned = (
        states.join(order_map, states["order_id"].eqNullSafe(order_map["_onk"]), "left")
        .join(customer_map, states["customer_id"].eqNullSafe(customer_map["_cnk"]), "left")
        .select(
            *PAIR,
            "_day",
            F.col("_oid").alias("order_id_sk"),
            F.col("_cid").alias("customer_id_sk"),
            normalize_text("_r.order_status").alias("order_status"),
            *[parse_timestamp(f"_r.{c}").alias(c) for c in ORDER_TIMESTAMPS],
        )
    )
    complete = F.col("order_id_sk").isNotNull() & F.col("customer_id_sk").isNotNull() & F.col(
        "order_status"
    ).isNotNull()
    for c in ORDER_TIMESTAMPS:
        complete = complete & F.col(c).isNotNull()
    cleaned = cleaned.withColumn("_ok", complete)

    load_day = cleaned.where("_ok").groupBy("order_id").agg(F.min("_day").alias("_load_day"))
    as_of = cleaned.join(load_day, "order_id").where(F.col("_day") <= F.col("_load_day"))
    latest = Window.partitionBy(*PAIR).orderBy(F.col("_day").desc())
    appended = (
        as_of.withColumn("_rn", F.row_number().over(latest))
        .where("_rn = 1 AND _ok")
        .select(
            F.col("order_id_sk").alias("order_id"),
            F.col("customer_id_sk").alias("customer_id"),
            "order_status",
            *ORDER_TIMESTAMPS,
            F.to_timestamp_ntz(F.date_add("_load_day", 1)).alias("loaded_at"),
        )
    )
    warehouse.replace("orders", appended, commit_id=f"{commit_id}/orders")
    return warehouse.read("orders")


def backfill_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the warehouse orders table from the order and customer sources of ``source_dir``."""
    from tidyload.plans.jobs import daily_run

    etl = daily_run(
        spark, source_dir, "backfill", with_registry=True, tables=("src_orders", "src_customers")
    )
    warehouse = TableStore(spark, f"{etl.workspace}/warehouse")
    return backfill_orders_tables(
        spark, etl.staged("src_orders"), etl.staged("src_customers"), etl.registry, warehouse, etl.run_id
    )
