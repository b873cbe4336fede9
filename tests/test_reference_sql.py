"""Every job with reference SQL returns exactly the rows of that SQL (DuckDB over the same tables)."""

import pytest
import sql_compare as sc

from tidyload.plans import consistency, jobs, repair, reports
from tidyload.plans.reference_sql import reference_queries

RENAMED = {"parse_timestamp": "parse_timestamp_texts", "normalize_text": "normalize_texts"}


def job(name):
    fn = RENAMED.get(name, name)
    for module in (jobs, reports, consistency, repair):
        if hasattr(module, fn):
            return getattr(module, fn)
    raise AttributeError(fn)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return sc.duck(odd)


@pytest.fixture(scope="module")
def duck_small(sf001):
    return sc.duck(sf001)


@pytest.mark.parametrize("name", sorted(reference_queries()))
def test_job_equals_reference_sql_on_odd_rows(spark, odd, duck_odd, name):
    got = [tuple(r) for r in job(name)(spark, odd).collect()]
    expected = duck_odd.execute(reference_queries()[name]).fetchall()
    spark_only, sql_only = sc.diff(got, expected)
    assert not spark_only and not sql_only, (spark_only, sql_only)


@pytest.mark.parametrize("name", ["transform_orders", "load_new_orders", "data_quality_report", "extend_key_map", "order_history", "recover_key_registry"])
def test_job_equals_reference_sql_small(spark, sf001, duck_small, name):
    got = [tuple(r) for r in job(name)(spark, sf001).collect()]
    expected = duck_small.execute(reference_queries()[name]).fetchall()
    spark_only, sql_only = sc.diff(got, expected)
    assert not spark_only and not sql_only, (spark_only, sql_only)
