"""Estimates against exact brute-force figures computed by DuckDB over the same tables."""

import pytest
import sql_compare as sc

from tidyload.plans import reports
from tidyload.plans.reference_sql import staged

KEYS = {
    "src_customers": "customer_id",
    "src_orders": "order_id",
    "src_order_items": "CASE WHEN order_id IS NOT NULL AND order_item_id IS NOT NULL THEN order_id || '|' || order_item_id END",
    "src_order_payments": "order_id",
    "src_order_reviews": "review_id",
    "src_products": "product_id",
    "src_sellers": "seller_id",
    "src_geolocation": "geolocation_zip_code_prefix",
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_distinct_keys_within_two_percent(spark, folder):
    con = sc.duck(folder)
    got = {r.table_name: r.approx_keys for r in reports.approx_distinct_keys(spark, folder).collect()}
    for t, k in KEYS.items():
        exact = con.execute(f"SELECT count(DISTINCT {k}) FROM ({staged(t)})").fetchone()[0]
        assert abs(got[t] - exact) <= 0.02 * exact, (t, got[t], exact)


def test_column_cardinality(spark, folder):
    con = sc.duck(folder)
    got = {(r.table_name, r.column_name): r for r in reports.approx_column_cardinality(spark, folder).collect()}
    for (t, c), r in got.items():
        typ = con.execute(f"SELECT typeof({c}) FROM {t} LIMIT 1").fetchone()[0]
        missing = f"{c} IS NULL" + (f" OR isnan({c})" if typ == "DOUBLE" else "")
        nulls, distinct = con.execute(
            f"SELECT count(*) FILTER (WHERE {missing}), count(DISTINCT CASE WHEN NOT ({missing}) THEN {c} END) FROM ({staged(t)})"
        ).fetchone()
        assert r.null_count == nulls, (t, c)
        assert abs(r.approx_distinct - distinct) <= 0.05 * distinct, (t, c, r.approx_distinct, distinct)


def test_heavy_hitters(spark, folder):
    con = sc.duck(folder)
    shares = dict(
        con.execute(
            f"SELECT seller_id, count(*) / sum(count(*)) OVER () FROM ({staged('src_order_items')}) GROUP BY seller_id"
        ).fetchall()
    )
    got = {r.seller_id: r.approx_share for r in reports.approx_heavy_hitter_keys(spark, folder).collect()}
    for s, share in shares.items():
        if share >= 0.01:
            assert s in got
        if share < 0.009:
            assert s not in got
    for s, v in got.items():
        assert abs(v - shares[s]) <= 0.001


def test_price_quantiles_rank_error(spark, folder):
    con = sc.duck(folder)
    prices = [r[0] for r in con.execute(f"SELECT price FROM ({staged('src_order_items')}) WHERE price IS NOT NULL AND NOT isnan(price) ORDER BY price").fetchall()]
    n = len(prices)
    for r in reports.approx_price_quantiles(spark, folder).collect():
        lo = prices.index(r.price) + 1
        hi = n - prices[::-1].index(r.price)
        target = r.quantile * n
        assert lo - 0.005 * n <= target <= hi + 0.005 * n, (r.quantile, r.price)
