"""Cross-table consistency checks on the cleaned tables.

* ``order_value_reconciliation``: an order's payments should add up to its lines' prices
  plus freight; orders where they do not are listed with both totals.
* ``dangling_references``: how many cleaned rows the default transform keeps although a
  parent or grandparent was dropped, i.e. what the cascade option removes, per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyload.plans.etl import run_concurrently
from tidyload.plans.jobs import daily_run
from tidyload.plans.spec import SOURCE_TABLES, SPECS

TOLERANCE = 0.01


def order_totals(items: DataFrame, payments: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Orders whose line totals (price + freight) and payment totals differ by more than
    ``tolerance``; an order with lines but no payments (or the reverse) has a null total.
    Both sides are aggregated per order before the join, so a large order is one row."""
    lines = items.groupBy("order_id").agg(
        F.round(F.sum(F.col("price") + F.col("freight_value")), 2).alias("items_total")
    )
    paid = payments.groupBy("order_id").agg(F.round(F.sum("payment_value"), 2).alias("payments_total"))
    both = lines.join(paid, "order_id", "full_outer")
    diff = F.coalesce(F.col("payments_total"), F.lit(0.0)) - F.coalesce(F.col("items_total"), F.lit(0.0))
    return both.select(
        "order_id", "items_total", "payments_total", F.round(diff, 2).alias("difference")
    ).where(F.col("items_total").isNull() | F.col("payments_total").isNull() | (F.abs(diff) > tolerance))


def order_value_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned orders whose payments do not match their lines' prices plus freight."""
    etl = daily_run(
        spark, source_dir, "order-values",
        tables=("src_order_items", "src_order_payments", "src_orders", "src_products", "src_sellers"),
    )
    run_concurrently(etl.transformed, ["src_order_items", "src_order_payments", "src_orders"])
    totals = order_totals(etl.transformed("src_order_items"), etl.transformed("src_order_payments"))
    return totals.join(etl.transformed("src_orders").select("order_id"), "order_id", "left_semi")


def dangling_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per child table: cleaned rows, rows whose whole parent chain survived, and the rest."""
    etl = daily_run(spark, source_dir, "dangling", tables=SOURCE_TABLES)
    etl.transform_all()
    parts = []
    for t in SOURCE_TABLES:
        if not SPECS[t].parents:
            continue
        # The cascade keeps each cleaned row at most once, so two counts tell how many it drops.
        cleaned = etl.transformed(t).agg(F.count(F.lit(1)).alias("n"))
        chained = etl.cascaded(t).agg(F.count(F.lit(1)).alias("c"))
        parts.append(
            cleaned.crossJoin(chained).select(
                F.lit(t).alias("table_name"),
                F.col("n").cast("long").alias("cleaned_rows"),
                F.col("c").cast("long").alias("chained_rows"),
                (F.col("n") - F.col("c")).cast("long").alias("dangling_rows"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
