"""Streaming jobs on a small landing folder built here: three arrival files, oldest first.

All order ids and texts are made up for the test.
"""

import os
import time
from datetime import datetime

import pytest
from pyspark.sql.types import LongType

from tidyload.plans.spec import declared_schema
from tidyload.session import set_modification_time
from tidyload.sources.table_store import TableStore
from tidyload.streaming import jobs as streams

COLS = [f.name for f in declared_schema("src_orders")]


def line(order, customer, status, purchase, ingest, ord_):
    return (order, customer, status, purchase, None, None, "1/9/2017 0:00", ingest, ord_)


FILES = [
    [  # day 1
        line("o1", "c1", "created", "1/1/2017 10:00", datetime(2017, 1, 1, 11), 0),
        line("o2", "c2", "created", "1/1/2017 12:00", datetime(2017, 1, 1, 13), 1),
        line("o1", "c1", "approved", "1/1/2017 10:00", datetime(2017, 1, 1, 11), 2),  # same time, later row
    ],
    [  # day 2
        line("o3", "c3", "created", None, datetime(2017, 1, 5, 9), 3),
        line("o2", "c2", " SHIPPED", "1/1/2017 12:00", datetime(2017, 1, 5, 10), 4),
        line("o4", "c4", "created", "1/5/2017 8:00", datetime(2017, 1, 5, 10), 5),
    ],
    [  # day 3: o5 was bought long before the newest purchase seen
        line("o5", "c5", "created", "1/1/2017 0:00", datetime(2017, 1, 6, 9), 6),
        line("o1", "c1", "delivered", "1/1/2017 10:00", datetime(2017, 1, 6, 10), 7),
        line("o6", "c6", "created", "soon", datetime(2017, 1, 6, 11), 8),
    ],
]


@pytest.fixture()
def landing(spark, scratch):
    schema = declared_schema("src_orders").add("_ord", LongType())
    base = int(time.time() * 1000) - 100_000
    for i, rows in enumerate(FILES):
        path = f"{scratch}/landing/day{i}"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                set_modification_time(spark, f"{path}/{f}", base + i * 1000)
    return f"{scratch}/landing/*", schema, f"{scratch}/ws"


def test_first_arrival(spark, landing):
    path, schema, ws = landing
    out = streams.first_arrival_stream(spark, path, schema, ws, files_per_trigger=1)
    got = {r.order_id: r.order_status for r in out.collect()}
    assert got == {"o1": "created", "o2": "created", "o3": "created", "o4": "created", "o5": "created", "o6": "created"}


def test_first_arrival_restart(spark, landing):
    path, schema, ws = landing
    early = streams.first_arrival_stream(spark, path, schema, ws, files_per_trigger=1, stop_after_batches=1)
    assert 0 < early.count() < 6
    out = streams.first_arrival_stream(spark, path, schema, ws, files_per_trigger=1)
    assert sorted(r.order_id for r in out.collect()) == ["o1", "o2", "o3", "o4", "o5", "o6"]


def test_latest_status(spark, landing):
    path, schema, ws = landing
    out = streams.latest_version_stream(
        spark, path, schema, ws, ["order_id"], "status", transform=streams.latest_order_status, files_per_trigger=1,
        compact_after=1,
    )
    got = {r.order_id: r.order_status for r in out.collect()}
    assert got["o1"] == "Delivered" and got["o2"] == "Shipped" and len(got) == 6


def test_late_rows(spark, landing):
    path, schema, ws = landing
    main, quarantine = streams.late_row_quarantine_stream(spark, path, schema, ws, files_per_trigger=1)
    got = sorted((r.order_id, r.reason) for r in quarantine.collect())
    # On day 3 the newest earlier purchase is o4's (1/5 8:00), so the watermark is 1/2 8:00:
    # o5 (bought 1/1 0:00) and o1's re-delivered line (bought 1/1 10:00) fall behind it.
    assert got == [("o1", "late"), ("o3", "no_event_time"), ("o5", "late"), ("o6", "no_event_time")]
    assert main.count() == 5


def land(spark, folder, files):
    """One landing file for each list of orders lines, oldest first."""
    schema = declared_schema("src_orders").add("_ord", LongType())
    for i, rows in enumerate(files):
        path = f"{folder}/day{i:03d}"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                set_modification_time(spark, f"{path}/{f}", int(time.time() * 1000) - 1_000_000 + i * 1000)
    return f"{folder}/*", schema


def test_late_rows_do_not_depend_on_batches(spark, scratch):
    at = [datetime(2017, 1, d, 9) for d in (1, 9, 9, 9, 9, 20)]
    bought = ["1/1/2017 8:00", "1/9/2017 8:00", "1/1/2017 9:00", "1/20/2017 8:00", "1/5/2017 8:00", "1/10/2017 8:00"]
    rows = [line(f"o{i}", "c", "created", b, t, i) for i, (b, t) in enumerate(zip(bought, at))]
    path, schema = land(spark, f"{scratch}/landing", [[r] for r in rows])
    for files in (1, 2, 3, 100):
        _, quarantine = streams.late_row_quarantine_stream(spark, path, schema, f"{scratch}/ws{files}", files_per_trigger=files)
        # The four lines of January 9 see only the first purchase; the last line sees January 20.
        assert [r.order_id for r in quarantine.collect()] == ["o5"]


def test_orders_load_alike_in_any_batches_and_after_a_stop(spark, scratch):
    full = lambda order, customer, day, ord_, status="created", bought="1/1/2017 10:00": (
        order, customer, status, bought, "1/1/2017 11:00", "1/3/2017 0:00", "1/9/2017 0:00", datetime(2017, 1, day, 9), ord_
    )
    files = [
        [full("o1", "c1", 1, 1), full("o2", "c2", 1, 0, " SHIPPED")],
        [full("o1", "c1", 2, 2, "late"), full("o1", "c2", 2, 3), full("held", "c1", 2, 4)],
        [full("o3", "c1", 3, 5, bought="soon"), full("o4", "nobody", 3, 6), full("o5", "gone", 3, 7)],
        [full("o3", "c1", 4, 8), full("o6", "c3", 4, 9)],
    ]
    path, schema = land(spark, f"{scratch}/landing", files)
    customers = spark.createDataFrame([("c3", 0), ("c1", 1), ("c2", 2)], "customer_id string, _ord long")
    ids = [("order", "held", 7), ("customer", "c1", 3), ("customer", "gone", 4)]
    dw = "order_id long, customer_id long, order_status string, order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
    dw += "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz, loaded_at timestamp_ntz"
    for name, batch, stops in (("one", 1, [1, None]), ("two", 2, [1, 1, None]), ("all", 100, [None, None])):
        registry, warehouse = TableStore(spark, f"{scratch}/{name}/r"), TableStore(spark, f"{scratch}/{name}/w")
        first_seen = [(*i, datetime(2016, 1, 1)) for i in ids]
        registry.append("key_registry", spark.createDataFrame(first_seen, "entity string, natural_key string, surrogate_id long, first_seen timestamp_ntz"))
        warehouse.append("orders", spark.createDataFrame([(7, 3, "Created", *[datetime(2016, 1, 1)] * 5)], dw))
        for stop in stops:
            args = (spark, path, schema, f"{scratch}/{name}/ws", registry, warehouse, customers, batch, stop)
            out = streams.load_orders_stream(*args)
        assert sorted((r.order_id, r.customer_id, r.order_status) for r in out.collect()) == [
            (8, 6, "Shipped"), (9, 3, "Created"), (9, 6, "Created"), (13, 5, "Created"),
        ]
        assert warehouse.read("orders").count() == 5


def test_null_profile(spark, landing):
    path, schema, ws = landing
    got = {r.column_name: (r.rows, r.null_count) for r in streams.null_profile_stream(spark, path, schema, ws, 1).collect()}
    assert got["order_purchase_timestamp"] == (9, 1)
    assert got["order_approved_at"] == (9, 9)
    assert got["order_id"] == (9, 0)


def test_key_assignment(spark, landing, scratch):
    path, schema, ws = landing
    registry = TableStore(spark, f"{scratch}/registry")
    registry.append(
        "key_registry",
        spark.createDataFrame(
            [("order", "o2", 10, datetime(2016, 1, 1))], "entity string, natural_key string, surrogate_id long, first_seen timestamp_ntz"
        ),
    )
    out = streams.key_assignment_stream(spark, path, schema, ws, registry, files_per_trigger=1)
    got = {r.natural_key: r.surrogate_id for r in out.collect()}
    assert got == {"o1": 11, "o3": 12, "o4": 13, "o5": 14, "o6": 15}


def test_bulk_delivery_with_one_timestamp_is_sorted_in_several_parts(spark, scratch):
    rows = spark.range(5000).selectExpr("(id * 7919) % 5000 AS _ord", "timestamp_ntz '2017-01-01 00:00:00' AS ingest_ts")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        placed = streams.in_order(rows, ["ingest_ts", "_ord"], f"{scratch}/sorted").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [r._ord for r in sorted(placed, key=lambda r: (r._part, r._row))] == list(range(5000))
    assert len({r._part for r in placed}) > 1


def test_keys_of_a_bulk_delivery_follow_source_order(spark, scratch):
    schema = declared_schema("src_orders").add("_ord", LongType())
    at = datetime(2017, 1, 1, 11)
    rows = [line(f"o{i % 40}", "c", "created", "1/1/2017 10:00", at, 99 - i) for i in range(100)]
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/bulk/day0")
    registry = TableStore(spark, f"{scratch}/bulk_registry")
    registry.append(
        "key_registry",
        spark.createDataFrame([("order", "o39", 4, at)], "entity string, natural_key string, surrogate_id long, first_seen timestamp_ntz"),
    )
    out = streams.key_assignment_stream(spark, f"{scratch}/bulk/*", schema, f"{scratch}/bulk_ws", registry)
    first = {}
    for r in sorted(rows, key=lambda r: r[-1]):
        first.setdefault(r[0], len(first))
    wanted = [k for k in first if k != "o39"]
    assert {r.natural_key: r.surrogate_id for r in out.collect()} == {k: 5 + i for i, k in enumerate(wanted)}
    assert registry.facts("key_registry") == {"largest_order_id": 43}
