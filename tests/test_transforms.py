from collections import Counter

import pandas_model as pm
import pytest

from tidyload.plans import jobs

TRANSFORMS = {
    "src_customers": jobs.transform_customers,
    "src_orders": jobs.transform_orders,
    "src_order_items": jobs.transform_order_items,
    "src_order_payments": jobs.transform_order_payments,
    "src_order_reviews": jobs.transform_order_reviews,
    "src_products": jobs.transform_products,
    "src_sellers": jobs.transform_sellers,
    "src_geolocation": jobs.transform_geolocation,
}


@pytest.fixture(scope="module")
def staged_sf01(sf01):
    return pm.load(sf01)


@pytest.fixture(scope="module")
def staged_odd(odd):
    return pm.load(odd)



@pytest.mark.parametrize("table", list(TRANSFORMS))
def test_transform_matches_rules(spark, sf01, staged_sf01, table):
    got = Counter(tuple(r) for r in TRANSFORMS[table](spark, sf01).collect())
    expected = Counter(pm.as_rows(pm.transform(staged_sf01, table)))
    assert got == expected


@pytest.mark.parametrize("table", list(TRANSFORMS))
def test_transform_matches_rules_on_odd_rows(spark, odd, staged_odd, table):
    got = Counter(tuple(r) for r in TRANSFORMS[table](spark, odd).collect())
    expected = Counter(pm.as_rows(pm.transform(staged_odd, table)))
    assert got == expected
