from datetime import datetime

import pandas_model as pm
import pytest
from pyspark.sql import functions as F

from tidyload.functions import normalize_text, null_tokens, parse_timestamp

TEXT_CASES = [
    ("N/A", "N/A"),
    ("SP", "Sp"),
    ("  SAO   paulo ", "Sao Paulo"),
    ("santa barbara d'oeste", "Santa Barbara D'Oeste"),
    ("cama_mesa_banho", "Cama_Mesa_Banho"),
    ("mogi-guaçu", "Mogi-Guaçu"),
    ("4-NOT SPECIFIED", "4-Not Specified"),
    ("3rd a1b", "3Rd A1B"),
    ("ßa", "Ssa"),
    (" a\tb\n", "A B"),
    ("   ", ""),
    ("x y z\u0085w\x1cv", "X Y Z W V"),
    ("beçu_tucá", "Beçu_Tucá"),
    ("ÉMILE  ÇA", "Émile Ça"),
    (None, None),
]

TS_CASES = [
    ("1/2/2017 3:04", datetime(2017, 1, 2, 3, 4)),
    ("01/02/2017 03:04", datetime(2017, 1, 2, 3, 4)),
    ("1/2/2017 3:4", datetime(2017, 1, 2, 3, 4)),
    ("1/2/2017  3:04", datetime(2017, 1, 2, 3, 4)),
    ("01/02/2017  03:04", datetime(2017, 1, 2, 3, 4)),
    ("3/12/2017 2:30", datetime(2017, 3, 12, 2, 30)),
    ("1/2/2017 3:04:05", None),
    ("1/2/17 3:04", None),
    ("2017-01-02 03:04", None),
    (" 1/2/2017 3:04", None),
    ("1/2/2017 3:04 ", None),
    ("1/2/2017 3:04\n", None),
    ("2/30/2017 1:00", None),
    ("13/1/2017 1:00", None),
    ("1/2/2017 24:00", None),
    ("1/2/2017 23:60", None),
    ("2/29/2016 0:00", datetime(2016, 2, 29, 0, 0)),
    ("soon", None),
    (None, None),
]


def test_normalize_text_vectors(spark):
    df = spark.createDataFrame([(a,) for a, _ in TEXT_CASES], "t string")
    got = [r[0] for r in df.select(normalize_text("t")).collect()]
    assert got == [b for _, b in TEXT_CASES]


def test_normalize_text_is_idempotent(spark):
    df = spark.createDataFrame([(a,) for a, _ in TEXT_CASES], "t string")
    once = df.select(normalize_text("t").alias("t"))
    twice = once.select(normalize_text("t").alias("t"))
    assert once.collect() == twice.collect()


def test_parse_timestamp_vectors(spark):
    df = spark.createDataFrame([(a,) for a, _ in TS_CASES], "t string")
    got = [r[0] for r in df.select(parse_timestamp("t")).collect()]
    assert got == [b for _, b in TS_CASES]


def test_parse_timestamp_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("3/12/2017 2:30",)], "t string")
        assert df.select(parse_timestamp("t")).collect()[0][0] == datetime(2017, 3, 12, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_null_tokens_exact_match_only(spark):
    vals = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None", "<NA>",
            "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"]
    kept = [" NA", "none", "na ", "N/a", "0", "x"]
    df = spark.createDataFrame([(v,) for v in vals + kept], "t string")
    got = [r[0] for r in df.select(null_tokens("t")).collect()]
    assert got == [None] * len(vals) + kept


@pytest.mark.parametrize(
    "table,column",
    [
        ("src_customers", "customer_city"),
        ("src_sellers", "seller_city"),
        ("src_geolocation", "geolocation_city"),
        ("src_order_reviews", "review_comment_message"),
        ("src_order_reviews", "review_comment_title"),
    ],
)
def test_normalize_text_matches_python_on_every_distinct_text(spark, sf01, odd, table, column):
    for folder in (sf01, odd):
        df = spark.read.parquet(f"{folder}/{table}.parquet").select(F.col(column).alias("t")).distinct()
        rows = df.select("t", normalize_text("t").alias("n")).collect()
        bad = [(r.t, r.n) for r in rows if r.n != pm.normalize(r.t)]
        assert not bad, bad[:5]


@pytest.mark.parametrize(
    "table,column",
    [
        ("src_orders", "order_purchase_timestamp"),
        ("src_orders", "order_approved_at"),
        ("src_order_items", "shipping_limit_date"),
        ("src_order_reviews", "review_answer_timestamp"),
    ],
)
def test_parse_timestamp_matches_python_on_every_distinct_text(spark, sf01, odd, table, column):
    for folder in (sf01, odd):
        df = spark.read.parquet(f"{folder}/{table}.parquet").select(F.col(column).alias("t")).distinct()
        rows = df.select("t", parse_timestamp("t").alias("p")).collect()
        bad = [(r.t, r.p) for r in rows if r.p != pm.parse(r.t)]
        assert not bad, bad[:5]
