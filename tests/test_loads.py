from collections import Counter

from pyspark.sql import functions as F

from tidyload.plans import jobs
from tidyload.plans.etl import REGISTRY, DailyEtl

ORDER_COLS = jobs.ORDER_COLUMNS


def test_load_new_orders_laws(spark, sf001):
    etl = jobs.daily_run(spark, sf001, "t-load", with_registry=True, with_warehouse=True)
    out = etl.load("src_orders").select(*ORDER_COLS)
    dw = spark.read.parquet(f"{sf001}/dw_orders.parquet")
    assert out.join(dw, "order_id", "left_semi").count() == 0
    reg0 = spark.read.parquet(f"{sf001}/key_registry.parquet").where("entity = 'order'")
    today = etl.transformed("src_orders")
    staged = etl.staged("src_orders").select("order_id").distinct()
    known = reg0.join(staged.withColumnRenamed("order_id", "natural_key"), "natural_key", "left_semi")
    mapped = etl.key_map("order").join(known.select("natural_key", F.col("surrogate_id").alias("old")), "natural_key")
    assert mapped.where("surrogate_id <> old").count() == 0
    # today's rows split exactly into appended and already held
    matched = jobs.incremental.matched_rows(today.drop("_ord"), dw, ["order_id"]).count()
    assert matched + out.count() == today.count()


def test_rerun_appends_nothing_and_adds_no_ids(spark, sf001):
    first = jobs.daily_run(spark, sf001, "t-rerun", with_registry=True, with_warehouse=True)
    first.load("src_orders")
    size = first.registry.read(REGISTRY).count()
    second = DailyEtl(spark, first.sources, first.workspace + "/again", first.registry, first.warehouse)
    assert second.load("src_orders").count() == 0
    assert first.registry.read(REGISTRY).count() == size


def test_resume_equals_uninterrupted(spark, sf001):
    whole = jobs.daily_run(spark, sf001, "t-whole", with_registry=True, with_warehouse=True, run_id="r1")
    whole.load("src_orders")
    expected = Counter(tuple(r) for r in whole.warehouse.read("orders").select(*ORDER_COLS).collect())
    resumed = Counter(tuple(r) for r in jobs.resume_interrupted_load(spark, sf001).collect())
    assert resumed == expected


def test_upsert_is_idempotent(spark, sf001):
    etl = jobs.daily_run(spark, sf001, "t-upsert", with_registry=True, with_warehouse=True)
    today = etl.transformed("src_orders")
    current = etl.warehouse.read("orders")
    once = jobs.incremental.upsert_rows(current, today.withColumn("loaded_at", F.lit(None).cast("timestamp_ntz")), ["order_id"])
    twice = jobs.incremental.upsert_rows(once, today.withColumn("loaded_at", F.lit(None).cast("timestamp_ntz")), ["order_id"])
    assert Counter(map(tuple, once.collect())) == Counter(map(tuple, twice.collect()))


def test_cascade_leaves_no_dangling_parent(spark, sf001):
    out = jobs.drop_orphans_cascade(spark, sf001)
    etl = jobs.daily_run(spark, sf001, "t-cascade")
    orders = etl.transformed("src_orders").join(etl.transformed("src_customers"), "customer_id", "left_semi")
    assert out.join(orders, "order_id", "left_anti").count() == 0
    assert out.join(etl.transformed("src_products"), "product_id", "left_anti").count() == 0


def test_load_all_tables_loads_parents_first(spark, sf001, monkeypatch):
    finished = []
    load = DailyEtl.load

    def noted(etl, table, mode="insert"):
        # A parent must be complete before a child starts.
        assert {p for _, p, _ in jobs.SPECS[table].parents} <= set(finished)
        out = load(etl, table, mode)
        finished.append(table)
        return out

    monkeypatch.setattr(DailyEtl, "load", noted)
    summary = {r.table_name: r for r in jobs.load_all_tables(spark, sf001).collect()}
    assert set(summary) == set(jobs.SPECS) == set(finished)


def test_dangling_references_count_what_cascade_drops(spark, sf001):
    from tidyload.plans.consistency import dangling_references

    got = {r.table_name: r for r in dangling_references(spark, sf001).collect()}
    items = got["src_order_items"]
    assert items.chained_rows == jobs.drop_orphans_cascade(spark, sf001).count()
    assert items.cleaned_rows == jobs.transform_order_items(spark, sf001).count()
    assert items.dangling_rows == items.cleaned_rows - items.chained_rows
