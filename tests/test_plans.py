"""Plan checks: no Python in the cleaning plans, and map-side reduction before shuffles."""

import re

from tidyload.functions.timestamps import parse_timestamp
from tidyload.operators.dedup import dedup_first
from tidyload.operators.keys import apply_key_map, extend_key_map
from tidyload.plans import consistency, jobs
from tidyload.plans.etl import DailyEtl, parquet_sources
from tidyload.plans.spec import SPECS, declared_schema
from tidyload.plans.transform import prepare_table, shorten_incomplete, transform_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_transforms_run_without_python(spark, sf001):
    etl = jobs.daily_run(spark, sf001, "t-plan")
    for table, spec in SPECS.items():
        maps = {e: etl.key_map(e) for e in set(spec.entity_columns.values())}
        text = plan_text(transform_table(etl.staged(table), spec, maps))
        assert "Python" not in text and "ArrowEval" not in text, table


def test_keep_first_limits_rows_before_the_shuffle(spark, sf001):
    etl = jobs.daily_run(spark, sf001, "t-plan2")
    df = dedup_first(etl.staged("src_order_items"), ["order_id", "order_item_id"])
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text


def test_staged_scan_reads_only_needed_columns(spark, sf001):
    etl = jobs.daily_run(spark, sf001, "t-plan3")
    df = etl.staged("src_orders").select("order_id").where("order_id = 'x'")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(order_id), EqualTo(order_id,x)]" in text
    assert "ReadSchema: struct<order_id:string>" in text


def test_rows_are_shuffled_once_for_keep_first_and_the_first_key_lookup(spark, scratch):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with maps too large to broadcast
    try:
        spark.createDataFrame([("a", 0)], "natural_key string, surrogate_id long").write.parquet(f"{scratch}/ids")
        ids = spark.read.parquet(f"{scratch}/ids")
        for table, lookups in (("src_customers", 1), ("src_orders", 2), ("src_order_items", 3), ("src_order_payments", 1)):
            rows = spark.createDataFrame([], declared_schema(table).add("_ord", "long"))
            rows.write.parquet(f"{scratch}/{table}")
            spec = SPECS[table]
            text = plan_text(prepare_table(spark.read.parquet(f"{scratch}/{table}"), spec, dict.fromkeys(spec.entity_columns.values(), ids)))
            # One shuffle of each map, and one of the rows for each lookup; keep-first shares the first.
            assert text.count("Exchange hashpartitioning") == 2 * lookups, table
            # Keys are packed before they are shuffled, in the rows and in the maps.
            assert all(f"unhex({c}#" in text for c in (*spec.entity_columns, "natural_key")), table
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_todays_keys_are_shuffled_once_to_find_the_new_ones(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with a registry too large to broadcast
    try:
        registry = spark.createDataFrame([("order", "a", 0)], "entity string, natural_key string, surrogate_id long")
        today = spark.createDataFrame([("order", "b", 5), ("order", "b", 3)], "entity string, natural_key string, _first long")
        text = plan_text(extend_key_map(registry, today).where("is_new"))
        # New keys are worked out to count them and to number them, each time from one shuffle of today's keys
        # and one of the registry's.
        assert len(re.findall(r"Exchange hashpartitioning\(entity#\d+, _key#\d+", text)) == 4
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_null_key_takes_the_id_of_the_null_key(spark):
    ids = spark.createDataFrame([("a", 1), (None, 7)], "natural_key string, surrogate_id long")
    rows = spark.createDataFrame([("a",), (None,), ("b",)], "k string")
    assert sorted(r.k or 0 for r in apply_key_map(rows, "k", ids).collect()) == [0, 1, 7]


def test_dangling_references_are_counted_without_matching_rows_by_position(spark, sf001):
    assert "_ord#" not in plan_text(consistency.dangling_references(spark, sf001))


def test_timestamps_are_matched_once(spark):
    text = plan_text(spark.range(1).selectExpr("string(id) AS t").select(parse_timestamp("t").alias("at"))).lower()
    assert text.count("rlike") == 1 and "regexp" not in text


def test_texts_of_incomplete_rows_are_neither_shuffled_nor_written(spark, scratch):
    at, text = "5/6/2024 7:08", "a long message " * 20
    rows = [
        ("r1", "o1", 5, None, text, at, at),  # comes first, so the complete row of r1 is dropped as well
        ("r1", "o1", 5, "title", text, at, at),
        ("r2", "o1", 4, "title", text, at, at),
        ("r3", "o2", 3, None, text, at, "never"),
        ("r4", "o2", 3, None, text, at, "never"),
    ]
    sources = {"src_order_reviews": rows, "src_orders": [(order, *[None] * 7) for order in ("o1", "o2")]}
    for table, content in sources.items():
        spark.createDataFrame(content, declared_schema(table)).coalesce(1).write.parquet(f"{scratch}/{table}.parquet")
    etl = DailyEtl(spark, parquet_sources(scratch, sources), f"{scratch}/run")
    shortened = shorten_incomplete(etl.staged("src_order_reviews"), SPECS["src_order_reviews"]).orderBy("_ord").collect()
    assert [r.review_comment_message for r in shortened] == [None, text, text, None, None]
    cleaned = etl.transformed("src_order_reviews")
    # Two of four answers are timestamps, incomplete rows included, so the column holds timestamps.
    assert dict(cleaned.dtypes)["review_answer_timestamp"] == "timestamp_ntz"
    assert [(r.review_id, r.order_id, r.review_comment_title) for r in cleaned.collect()] == [(1, 0, "Title")]
    assert spark.read.parquet(f"{scratch}/run/complete/src_order_reviews").count() == 1
