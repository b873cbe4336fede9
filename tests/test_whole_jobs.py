"""Whole-pipeline jobs checked against their parts, and the weight model on held-out rows."""

import os

from pyspark.sql import functions as F

from tidyload.plans import jobs, reports
from tidyload.plans.imputation import _features, fit_weight_model, holdout_errors, impute_product_weight, predict_weight
from tidyload.plans.spec import SOURCE_TABLES
from tidyload.operators.dedup import dedup_first


def test_transform_all_matches_single_transforms(spark, sf001):
    got = {r.table_name: r.rows for r in jobs.transform_all(spark, sf001).collect()}
    singles = {
        "src_customers": jobs.transform_customers,
        "src_orders": jobs.transform_orders,
        "src_order_items": jobs.transform_order_items,
        "src_order_payments": jobs.transform_order_payments,
        "src_order_reviews": jobs.transform_order_reviews,
        "src_products": jobs.transform_products,
        "src_sellers": jobs.transform_sellers,
        "src_geolocation": jobs.transform_geolocation,
    }
    assert set(got) == set(SOURCE_TABLES)
    for t, fn in singles.items():
        assert got[t] == fn(spark, sf001).count(), t


def test_daily_job_summary(spark, sf001):
    rows = {r.table_name: r for r in jobs.run_daily_etl(spark, sf001).collect()}
    assert set(rows) == set(SOURCE_TABLES)
    # orders: exactly the rows the insert-only orders load appends
    assert rows["src_orders"].rows_appended == jobs.load_new_orders(spark, sf001).count()


def test_schema_validation_stops_a_drifted_table(spark, sf001, scratch):
    for t in SOURCE_TABLES:
        df = spark.read.parquet(f"{sf001}/{t}.parquet")
        if t == "src_sellers":
            df = df.withColumn("seller_zip_code_prefix", F.col("seller_zip_code_prefix").cast("int"))
        df.write.parquet(f"{scratch}/{t}.parquet")
    rows = reports.validate_source_schemas(spark, scratch).collect()
    bad = {(r.table_name, r.column_name) for r in rows if not r.ok}
    assert bad == {("src_sellers", "seller_zip_code_prefix")}
    assert all(r.ok for r in reports.validate_source_schemas(spark, sf001).collect())


def test_weight_model_beats_category_median_on_held_out_products(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    etl = jobs.daily_run(spark, folder, "t-weights", staging="view")
    feats = _features(dedup_first(etl.staged("src_products"), ["product_id"]))
    labelled = feats.where(F.col("_w") > 0)
    model = fit_weight_model(labelled.where(~F.col("_holdout")))
    err = holdout_errors(predict_weight(labelled.where("_holdout"), model)).collect()[0]
    assert err.model_median_rel_error <= 0.40
    assert err.model_median_rel_error <= 0.8 * err.baseline_median_rel_error
    out = impute_product_weight(spark, folder)
    missing = feats.where(F.col("_w").isNull()).count()
    assert out.count() == missing and out.where("predicted_weight_g > 0").count() == missing


def test_results_ignore_partition_count(spark, odd):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = sorted(tuple(r) for r in jobs.transform_order_items(spark, odd).collect())
        keys_few = sorted(tuple(r) for r in jobs.build_key_map(spark, odd).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = sorted(tuple(r) for r in jobs.transform_order_items(spark, odd).collect())
        keys_many = sorted(tuple(r) for r in jobs.build_key_map(spark, odd).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many
    assert keys_few == keys_many
