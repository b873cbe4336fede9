"""A hand-worked eight-table example, from raw rows to cleaned tables and a first load.

All ids, names and values below are made up for the test.
"""

from datetime import datetime

import pytest

from tidyload.plans.etl import DailyEtl
from tidyload.plans.spec import declared_schema
from tidyload.sources.table_store import TableStore

T = datetime(2017, 1, 1, 12, 0)


def sources(spark, folder):
    data = {
        "src_customers": [
            ("c_b", "u1", "01001", "  SAO   paulo ", "sp"),
            ("c_a", "u2", "1002", "santa barbara d'oeste", "SP "),
            ("c_b", "u3", "01003", "other", "RJ"),
            ("c_c", None, "01004", "rio", "RJ"),
        ],
        "src_orders": [
            ("o_z", "c_a", "delivered", "1/2/2017 3:04", "1/2/2017 3:10", "1/5/2017 9:00", "1/9/2017 0:00", T),
            ("o_y", "c_c", "delivered", "01/03/2017 10:00", "1/3/2017 10:05", "1/6/2017 9:00", "1/9/2017 0:00", T),
            ("o_x", "c_missing", "delivered", "1/4/2017 0:00", "1/4/2017 0:05", "1/7/2017 9:00", "1/9/2017 0:00", T),
            ("o_w", "c_b", "delivered", "soon", "1/4/2017 0:05", "1/7/2017 9:00", "1/9/2017 0:00", T),
            ("o_z", "c_a", "shipped", "9/9/2017 9:09", "9/9/2017 9:10", None, "9/19/2017 0:00", T),
        ],
        "src_products": [
            ("p_2", "cama_mesa_banho", 10, 20, 1, 500.0, 1.0, 2.0, 3.0),
            ("p_1", None, 11, 21, 2, None, 1.0, 2.0, 3.0),
            ("p_2", "x", 12, 22, 3, 1.0, 1.0, 2.0, 3.0),
        ],
        "src_sellers": [("s_1", "01001", "mogi-guaçu", "SP"), ("s_2", "02002", None, None)],
        "src_order_items": [
            ("o_z", 1, "p_1", "s_1", "1/3/2017 3:04", 10.0, 1.0, T),
            ("o_z", 1, "p_2", "s_2", "1/3/2017 3:04", 11.0, 1.0, T),
            ("o_z", 2, "p_missing", "s_1", "1/3/2017 3:04", 12.0, 1.0, T),
            ("o_x", 1, "p_2", "s_2", "1/3/2017 3:04", 13.0, 1.0, T),
        ],
        "src_order_payments": [
            ("o_z", 1, "credit_card", 1, 10.0),
            ("o_z", 1, "credit_card", 1, 10.0),
            ("o_z", 1, "CREDIT_CARD ", 1, 10.0),
            ("o_z", 2, "voucher", 1, 5.0),
        ],
        "src_order_reviews": [
            ("r_1", "o_z", 5, "good", "fine", "1/6/2017 0:00", "1/7/2017 1:00"),
            ("r_1", "o_y", 1, "bad", "no", "1/6/2017 0:00", "1/7/2017 1:00"),
            ("r_2", "o_missing", 3, "meh", "ok", "1/6/2017 0:00", "1/7/2017 1:00"),
            ("r_3", "o_y", 4, "ok", "nice", "1/6/2017 0:00", "1/7/2017 1:00"),
        ],
        "src_geolocation": [
            ("01037", -23.5, -46.6, "sao paulo", "SP"),
            ("1037", -23.6, -46.7, "other", "SP"),
            ("2000", -23.9, -46.3, None, "SP"),
            ("2000", -23.9, -46.3, "santos", "SP"),
        ],
    }
    paths = {}
    for t, rows in data.items():
        spark.createDataFrame(rows, declared_schema(t)).coalesce(1).write.parquet(f"{folder}/{t}.parquet")
        paths[t] = f"{folder}/{t}.parquet"
    return paths


@pytest.fixture()
def etl(spark, scratch):
    return DailyEtl(spark, sources(spark, scratch), f"{scratch}/ws")


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_customers(etl):
    assert rows(etl.transformed("src_customers"), "customer_id", "customer_zip_code_prefix", "customer_city", "customer_state") == [
        (0, 1001, "Sao Paulo", "Sp"),
        (1, 1002, "Santa Barbara D'Oeste", "Sp"),
    ]


def test_orders(etl):
    got = rows(etl.transformed("src_orders"), "order_id", "customer_id", "order_status", "order_purchase_timestamp")
    # o_x has an unknown customer and o_w an unreadable date; 3 of 4 dates parse, so the
    # column is a timestamp.
    assert got == [
        (0, 1, "Delivered", datetime(2017, 1, 2, 3, 4)),
        (1, 2, "Delivered", datetime(2017, 1, 3, 10, 0)),
    ]


def test_products_and_sellers(etl):
    assert rows(etl.transformed("src_products"), "product_id", "product_category_name", "product_weight_g") == [
        (0, "Cama_Mesa_Banho", 500.0),
        (1, "N/A", 0.0),
    ]
    assert rows(etl.transformed("src_sellers"), "seller_id", "seller_city", "seller_state") == [
        (0, "Mogi-Guaçu", "Sp"),
        (1, "N/A", "N/A"),
    ]


def test_order_lines_payments_reviews(etl):
    assert rows(etl.transformed("src_order_items"), "order_id", "order_item_id", "product_id", "seller_id") == [
        (0, 1, 1, 0),
        (2, 1, 0, 1),
    ]
    assert rows(etl.transformed("src_order_payments"), "order_id", "payment_sequential", "payment_type") == [
        (0, 1, "Credit_Card"),
        (0, 2, "Voucher"),
    ]
    assert rows(etl.transformed("src_order_reviews"), "review_id", "order_id", "review_score") == [(0, 0, 5), (2, 1, 4)]


def test_geolocation_prefix_is_one_integer_key(etl):
    assert rows(etl.transformed("src_geolocation"), "geolocation_zip_code_prefix", "geolocation_city") == [(1037, "Sao Paulo")]


def test_cascade_removes_lines_of_dropped_parents(etl):
    assert rows(etl.cascaded("src_order_items"), "order_id", "order_item_id") == [(0, 1)]


def test_first_load_then_rerun(spark, etl, scratch):
    etl.warehouse = TableStore(spark, f"{scratch}/wh")
    first = etl.load_all()
    assert first["src_orders"].count() == 2
    assert sorted(r.order_index for r in etl.warehouse.read("orderItems").collect()) == [1, 2]
    again = DailyEtl(spark, etl.sources, f"{scratch}/ws2", warehouse=etl.warehouse)
    assert all(df.count() == 0 for df in again.load_all().values())


def test_upsert_mode_replaces_held_orders(spark, etl, scratch):
    etl.warehouse = TableStore(spark, f"{scratch}/wh-up")
    etl.load("src_customers")
    etl.load("src_orders")
    again = DailyEtl(spark, etl.sources, f"{scratch}/ws-up", warehouse=etl.warehouse)
    again.load("src_orders", mode="upsert")
    assert sorted(r.order_id for r in etl.warehouse.read("orders").collect()) == [0, 1]


def test_ids_stay_stable_when_a_key_appears_before_old_ones(spark, scratch):
    """A seller added at the top of the export keeps old ids and gets the next free one."""
    from tidyload.plans.etl import REGISTRY

    first = sources(spark, f"{scratch}/day1")
    registry = TableStore(spark, f"{scratch}/registry")
    registry.append(
        REGISTRY,
        spark.createDataFrame([], "entity string, natural_key string, surrogate_id long, first_seen timestamp_ntz"),
    )
    warehouse = TableStore(spark, f"{scratch}/wh-ids")
    day1 = DailyEtl(spark, first, f"{scratch}/ws-day1", registry=registry, warehouse=warehouse)
    day1.load_all()
    sellers = {r.natural_key: r.surrogate_id for r in day1.key_map("seller").collect()}
    assert sellers == {"s_1": 0, "s_2": 1}

    second = dict(first)
    rows = [("s_3", "03003", "nova", "MG")] + [tuple(r) for r in spark.read.parquet(first["src_sellers"]).collect()]
    spark.createDataFrame(rows, declared_schema("src_sellers")).coalesce(1).write.parquet(f"{scratch}/day2/src_sellers.parquet")
    second["src_sellers"] = f"{scratch}/day2/src_sellers.parquet"
    day2 = DailyEtl(spark, second, f"{scratch}/ws-day2", registry=registry, warehouse=warehouse)
    loaded = day2.load_all()
    assert {r.natural_key: r.surrogate_id for r in day2.key_map("seller").collect()} == {"s_1": 0, "s_2": 1, "s_3": 2}
    assert [r.seller_id for r in loaded["src_sellers"].collect()] == [2]
    assert loaded["src_orders"].count() == 0
