"""Runs that share a warehouse, mixed source formats, and small hand-worked inputs for single rules."""

import json
import os

import pytest
from pyspark.sql import functions as F

from tidyload.functions.timestamps import wall_clock_seconds
from tidyload.operators.keys import extend_key_map
from tidyload.plans import consistency, jobs, reports
from tidyload.plans.etl import REGISTRY, DailyEtl, Source
from tidyload.plans.spec import SOURCE_TABLES, SPECS
from tidyload.sources.json_doc import read_json_document
from tidyload.sources.table_store import TableStore

def linked_tables(tables, folder, without):
    """A new folder with links to all files of ``tables`` but one."""
    os.makedirs(folder)
    for name in os.listdir(tables):
        if name != f"{without}.parquet":
            os.symlink(f"{tables}/{name}", f"{folder}/{name}")
    return folder


PRODUCTS = "id string, weight double"


def test_second_run_over_the_same_sources_appends_nothing(spark, sf001, scratch):
    first = jobs.run_daily_etl(spark, sf001, home=scratch, run_id="monday").collect()
    assert all(r["rows_appended"] > 0 for r in first if r["target"] not in ("orderReviews",))
    registry, warehouse = TableStore(spark, f"{scratch}/registry"), TableStore(spark, f"{scratch}/warehouse")
    ids = registry.read(REGISTRY).count()
    rows = {s.target: warehouse.read(s.target).count() for s in SPECS.values()}
    jobs.run_daily_etl(spark, sf001, home=scratch, run_id="monday")  # restarted
    second = jobs.run_daily_etl(spark, sf001, home=scratch).collect()
    assert [r["rows_appended"] for r in second] == [0] * len(SOURCE_TABLES)
    assert registry.read(REGISTRY).count() == ids
    assert {s.target: warehouse.read(s.target).count() for s in SPECS.values()} == rows
    staged = TableStore(spark, f"{scratch}/staging").read("src_orders")
    assert staged.count() == spark.read.parquet(f"{sf001}/src_orders.parquet").count()


@pytest.mark.parametrize(
    "text",
    [
        '[{"id": "a", "weight": 1.5}, {"id": null, "weight": 2}]',
        '{"id": ["a", null], "weight": [1.5, 2]}',
        '{"id": {"0": "a", "1": null}, "weight": {"0": 1.5, "1": 2}}',
        '{\n "id": {"0": "a", "1": null},\n "weight": {"0": 1.5, "1": 2}\n}',
        '{"id": "a", "weight": 1.5}\n{"id": null, "weight": 2}',
    ],
)
def test_json_shapes_give_equal_tables(spark, scratch, text):
    path = os.path.join(scratch, "products.json")
    with open(path, "w") as out:
        out.write(text)
    schema = spark.createDataFrame([], PRODUCTS).schema
    rows = read_json_document(spark, path, schema).orderBy("_ord").select("id", "weight").collect()
    assert [tuple(r) for r in rows] == [("a", 1.5), (None, 2.0)]


def test_one_json_line_is_one_row_and_other_text_fails(spark, scratch):
    schema = spark.createDataFrame([], PRODUCTS).schema
    for name, text in (("one", '{"id": "a", "weight": 1}\n'), ("bad", "id,weight\na,1\n")):
        with open(os.path.join(scratch, name), "w") as out:
            out.write(text)
    assert read_json_document(spark, f"{scratch}/one", schema).count() == 1
    with pytest.raises(ValueError):
        read_json_document(spark, f"{scratch}/bad", schema)


def test_an_empty_list_stages_nothing(spark, sf001, scratch):
    etl = DailyEtl(spark, {"src_orders": f"{sf001}/src_orders.parquet"}, scratch)
    assert etl.stage([]) == [] and not os.path.exists(f"{scratch}/staging")


def test_sources_of_several_formats_stage_alike(spark, sf001, scratch):
    plain = {t: f"{sf001}/{t}.parquet" for t in ("src_order_reviews", "src_products", "src_sellers")}
    reviews, products = (spark.read.parquet(plain[t]) for t in ("src_order_reviews", "src_products"))
    options = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    reviews.coalesce(1).write.options(**options).csv(f"{scratch}/reviews")
    columns = {c: dict(enumerate(r[0] for r in products.select(c).collect())) for c in products.columns}
    with open(f"{scratch}/products.json", "w") as out:
        json.dump(columns, out)
    mixed = plain | {
        "src_order_reviews": Source(f"{scratch}/reviews", "csv", multiline=True),
        "src_products": Source(f"{scratch}/products.json", "json"),
    }
    one, other = DailyEtl(spark, plain, f"{scratch}/one"), DailyEtl(spark, mixed, f"{scratch}/other")
    for table in plain:
        columns = [c for c in one.staged(table).columns if not c.startswith("_")]
        rows = [[tuple(r) for r in e.staged(table).orderBy("_ord").select(columns).collect()] for e in (one, other)]
        assert rows[0] == rows[1]


def test_a_null_key_keeps_its_id(spark):
    registry = spark.createDataFrame([("order", "a", 0), ("order", None, 1)], "entity string, natural_key string, surrogate_id long")
    today = spark.createDataFrame([("order", None, 5), ("order", "b", 6)], "entity string, natural_key string, _first long")
    rows = {(r["natural_key"], r["surrogate_id"], r["is_new"]) for r in extend_key_map(registry, today).collect()}
    assert rows == {("a", 0, False), (None, 1, False), ("b", 2, True)}


def test_clock_changes_do_not_change_a_difference(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.createDataFrame([("2017-03-12 01:30:00", "2017-03-12 03:15:00.5")], "a string, b string")
        found = times.select(wall_clock_seconds(F.col("a").cast("timestamp_ntz"), F.col("b").cast("timestamp_ntz"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert float(found) == 6300.5


def test_quality_report_counts_rows_as_typed(spark, sf001, scratch):
    """Prefixes that are equal only as numbers are no repeated rows, but repeated keys."""
    folder = linked_tables(sf001, f"{scratch}/in", without="src_geolocation")
    schema = spark.read.parquet(f"{sf001}/src_geolocation.parquet").schema
    rows = [("01046", 1.0, 1.0, "x", "SP"), ("1046", 1.0, 1.0, "x", "SP"), ("12A", 1.0, 1.0, "x", "SP")]
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/src_geolocation.parquet")
    found = reports.data_quality_report(spark, folder).where("table_name = 'src_geolocation'").first()
    counts = ("rows", "duplicate_rows", "repeated_key_rows", "incomplete_rows", "orphan_rows")
    assert [found[c] for c in counts] == [3, 0, 1, 0, 0]


def test_reconciled_orders_are_cleaned_orders(spark, sf001):
    cleaned = jobs.transform_orders(spark, sf001).select("order_id")
    assert consistency.order_value_reconciliation(spark, sf001).join(cleaned, "order_id", "left_anti").count() == 0


def test_change_sets_split_todays_customers(spark, sf001):
    today = {tuple(r) for r in jobs.drop_columns(spark, sf001).collect()}
    split = [tuple(r) for r in jobs.split_by_match(spark, sf001).collect()]
    held = {r[0] for r in spark.read.parquet(f"{sf001}/dw_customers.parquet").select("customer_id").collect()}
    assert {r[1:] for r in split} == today and len(split) == len(today)
    assert all((r[0] == "updates") == (r[1] in held) for r in split)
    before = jobs.select_by_suffix(spark, sf001)
    assert before.columns[1:] == ["customer_zip_code_prefix_final", "customer_city_final", "customer_state_final"]
    assert {r[0] for r in before.collect()} == {r[1] for r in split if r[0] == "updates"}


def test_upserted_lines_replace_whole_orders(spark, sf001):
    old = spark.read.parquet(f"{sf001}/dw_order_items.parquet")
    new = jobs.upsert_order_lines(spark, sf001)
    largest = old.agg(F.max("order_index")).first()[0]
    added, kept = new.where(F.col("order_index") > largest), new.where(F.col("order_index") <= largest)
    assert new.columns == old.columns and added.count() > 0
    assert kept.exceptAll(old).count() == 0
    assert kept.join(added, "order_id", "left_semi").count() == 0
    assert old.join(new, "order_id", "left_anti").count() == 0
    assert sorted(r[0] - largest for r in added.select("order_index").collect()) == list(range(1, added.count() + 1))


def test_commits_are_found_in_the_latest_manifest(spark, scratch, monkeypatch):
    store = TableStore(spark, scratch)
    for i in range(6):
        store.append("t", spark.range(1), commit_id=f"c{i}")
    read = []
    monkeypatch.setattr(store, "snapshot", lambda *a, own=store.snapshot: read.append(a) or own(*a))
    store.append("t", spark.range(1), commit_id="c0")
    assert len(read) <= 2 and store.read("t").count() == 6
