"""Loads and updates of a warehouse that earlier runs filled, and why rows were dropped on the way."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tidyload.operators.incremental import mark_replaced
from tidyload.operators.ranges import balanced_ranges
from tidyload.plans import jobs, reports
from tidyload.plans.etl import REGISTRY, Source, delivered_sources
from tidyload.plans.spec import SOURCE_TABLES, SPECS
from tidyload.sources.table_store import TableStore


def held(spark, folder, spec):
    return None if spec.export == "dw_geolocation" else spark.read.parquet(f"{folder}/{spec.export}.parquet")


def test_a_filled_warehouse_takes_only_what_it_lacks(spark, sf001, scratch):
    appended = jobs.existing_warehouse_load(spark, sf001, scratch).collect()
    warehouse, registry = TableStore(spark, f"{scratch}/warehouse"), TableStore(spark, f"{scratch}/registry")
    counts, ids = Counter(r["table_name"] for r in appended), registry.read(REGISTRY).count()
    orders = {r["row_key"] for r in appended if r["table_name"] == "dw_orders"}
    assert orders == {r["order_id"] for r in jobs.load_new_orders(spark, sf001).collect()}
    for spec in SPECS.values():
        now, before = warehouse.read(spec.target), held(spark, sf001, spec)
        assert now.count() == counts[spec.export] + (before.count() if before else 0)
        if before is None:
            continue
        assert now.columns == before.columns and before.exceptAll(now).count() == 0
        new = now.exceptAll(before)
        assert new.join(before, list(spec.load_key), "left_semi").count() == 0
        if spec.identity:
            largest = before.agg(F.max(spec.identity)).first()[0]
            numbers = sorted(r["identity"] for r in appended if r["table_name"] == spec.export)
            assert numbers == list(range(largest + 1, largest + 1 + len(numbers)))
    assert jobs.existing_warehouse_load(spark, sf001, scratch).count() == 0
    assert registry.read(REGISTRY).count() == ids


def test_an_update_replaces_what_today_brings(spark, sf001, scratch):
    etl = jobs.standing_run(spark, sf001, scratch, run_id="monday")
    counts = {r["table_name"]: r for r in jobs.warehouse_update(etl).collect()}
    for table, spec in SPECS.items():
        before, after, today = held(spark, sf001, spec), etl.warehouse.read(spec.target), etl.todays_rows(table)
        n, found = before.count() if before else 0, counts[spec.export]
        assert found["rows_inserted"] == today.count()
        assert found["rows_after"] == after.count() == n - found["rows_deleted"] + found["rows_inserted"]
        own = [c for c in after.columns if c not in (spec.identity, "loaded_at")]
        replaced = after.join(today, list(spec.replaced_by), "left_semi").select(own)
        assert replaced.exceptAll(today.select(own)).count() == 0 == today.select(own).exceptAll(replaced).count()
        if before is not None:
            kept = before.join(today, list(spec.replaced_by), "left_anti").select(before.columns)
            assert kept.exceptAll(after).count() == 0 and found["rows_deleted"] == n - kept.count()
    versions = {s.target: etl.warehouse.versions(s.target) for s in SPECS.values()}
    again = jobs.warehouse_update(jobs.standing_run(spark, sf001, scratch, run_id="monday"))
    assert {r["table_name"]: r for r in again.collect()} == counts  # restarted: nothing is written again
    assert {s.target: etl.warehouse.versions(s.target) for s in SPECS.values()} == versions


def test_changes_are_marked_by_the_parents_key(spark):
    lines = "order_id long, line long, price int"
    old = spark.createDataFrame([(1, 1, 5), (1, 2, 5), (2, 1, 5), (None, 1, 5), (None, 1, 5)], lines)
    new = spark.createDataFrame([(1, 1, 9), (3, 1, 9), (3, 2, 9), (None, 2, 9)], lines)
    marked = Counter((r["order_id"], r["line"], r["_change"]) for r in mark_replaced(old, new, ["order_id"]).collect())
    deleted, inserted = [(1, 1), (1, 2), (None, 1), (None, 1)], [(1, 1), (3, 1), (3, 2), (None, 2)]
    assert marked == Counter([(2, 1, "kept")] + [(*r, "deleted") for r in deleted] + [(*r, "inserted") for r in inserted])


def test_causes_bound_the_rows_dropped(spark, odd):
    causes = {}
    for r in reports.dropped_row_causes(spark, odd).collect():
        causes.setdefault(r["table_name"], []).append(r)
    etl = jobs.daily_run(spark, odd, "causes")
    for table in SOURCE_TABLES:
        found, rows = causes[table], etl.cleaned(table)
        columns = [c for c in rows.columns if not c.startswith("_")]
        missing = [
            frozenset(c for c in columns if r[c] is None or isinstance(r[c], float) and math.isnan(r[c])) for r in rows.collect()
        ]
        assert [(r["column_name"], r["rows"], r["null_rows"], r["only_cause_rows"]) for r in found] == [
            (c, len(missing), sum(c in m for m in missing), missing.count({c})) for c in columns
        ]
        dropped = sum(map(bool, missing))
        assert sum(r["only_cause_rows"] for r in found) <= dropped <= sum(r["null_rows"] for r in found)


@pytest.mark.parametrize("seed", range(12))
def test_every_key_is_in_one_range_of_bounded_size(seed):
    rng = random.Random(seed)
    keys = ["".join(rng.choices("aZ\'é😀 0", k=rng.randint(0, 4))) for _ in range(rng.choice([0, 1, 7, 500]))]
    keys += rng.choices([*keys, "hot"], k=1)[:1] * rng.choice([0, 300])
    ranges = balanced_ranges(keys)
    inside = lambda r, k: not r.nulls and (r.lower is None or k >= r.lower) and (r.upper is None or k < r.upper)
    assert all(sum(inside(r, k) for r in ranges) == 1 for k in [*keys, "", "zz", "a\0", "hot\0", "\U0010ffff"])
    assert len(ranges) <= 26 and sum(r.nulls for r in ranges) == 1
    for r in ranges:
        held_keys = [k for k in keys if inside(r, k)]
        assert len(held_keys) <= len(keys) / 8 or len(set(held_keys)) == 1


def test_ranges_read_each_staged_row_once(spark, odd):
    ranges = {}
    for r in reports.balanced_read_ranges(spark, odd).collect():
        ranges.setdefault(r["table_name"], []).append(r)
    rows = jobs.daily_run(spark, odd, "ranges", staging="view").staged("src_sellers")
    key = rows.columns[0]
    with_odd_keys = rows.select(key).union(spark.createDataFrame([(None,), ("it's",), ("",), ("\uffff",)], "k string"))
    sampled = reports.sampled_ranges(rows, key)
    assert [(r.lower, r.upper, r.nulls) for r in sampled] == [tuple(r)[2:] for r in ranges["src_sellers"]]
    hits = [F.expr(r.condition(key)).cast("int") for r in sampled]
    assert with_odd_keys.where(sum((F.coalesce(h, F.lit(0)) for h in hits), F.lit(0)) != 1).count() == 0


def test_deliveries_are_found_by_their_names(spark, scratch):
    names = {t: "csv" if "order" in t else "json" if "products" in t else "parquet" for t in SPECS}
    for table, kind in names.items():
        open(f"{scratch}/{table}.{kind}", "w").close()
    found = delivered_sources(spark, scratch)
    assert found == {t: Source(f"{scratch}/{t}.{k}", k, multiline=k == "csv") for t, k in names.items()}
    open(f"{scratch}/src_orders.json", "w").close()
    with pytest.raises(ValueError, match="two formats"):
        delivered_sources(spark, scratch)
