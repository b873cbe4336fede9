from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidyload.operators import cleaning, dedup, incremental, integrity, keys, profiling


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_dedup_first_keeps_first_in_source_order_with_null_keys(spark):
    data = [
        ("a", 1, "x", 5), ("a", 1, "y", 2), ("b", 1, "z", 3),
        (None, 1, "n1", 9), (None, 1, "n2", 7), ("a", None, "m", 4), ("a", None, "m2", 1),
    ]
    df = spark.createDataFrame(data, "k string, j int, v string, _ord long")
    got = rows(dedup.dedup_first(df, ["k", "j"]).select("k", "j", "v"))
    assert got == Counter([("a", 1, "y"), ("b", 1, "z"), (None, 1, "n2"), ("a", None, "m2")])


def test_dedup_first_ignores_partitioning(spark):
    df = spark.range(5000).select(
        (F.col("id") % 37).cast("string").alias("k"), (F.col("id") * 7919 % 5000).alias("_ord"), F.col("id")
    )
    one = rows(dedup.dedup_first(df.repartition(1), ["k"]))
    many = rows(dedup.dedup_first(df.repartition(13), ["k"]))
    assert one == many and len(one) == 37


def test_dedup_first_latest(spark):
    df = spark.createDataFrame([("a", 1), ("a", 3), ("a", 2)], "k string, _ord long")
    assert dedup.dedup_first(df, ["k"], latest=True).collect()[0]["_ord"] == 3


def test_dedup_rows_treats_nulls_and_nan_as_equal(spark):
    data = [("a", None, 1.0, 0), ("a", None, 1.0, 1), ("a", "x", float("nan"), 2), ("a", "x", float("nan"), 3), ("A", None, 1.0, 4)]
    df = spark.createDataFrame(data, "k string, t string, v double, _ord long")
    out = dedup.dedup_rows(df).collect()
    assert len(out) == 3
    assert sorted(r["_ord"] for r in out) == [0, 2, 4]


def test_number_rows_across_many_buckets(spark):
    ords = [i * 37 % 1000 * 3 for i in range(1000)]
    df = spark.createDataFrame([(o,) for o in ords], "o long")
    got = {r["o"]: r["id"] for r in keys.number_rows(df, "o", "id", 10, bucket_bits=4).collect()}
    assert got == {o: 10 + i for i, o in enumerate(sorted(ords))}


def test_build_key_map_ranks_first_appearance(spark):
    data = [("k3", 0), ("k1", 1), ("k3", 2), ("k2", 3), ("k1", 4), (None, 5)]
    df = spark.createDataFrame(data, "key string, _ord long")
    got = {r["natural_key"]: r["surrogate_id"] for r in keys.build_key_map(df, "key").collect()}
    assert got == {"k3": 0, "k1": 1, "k2": 2, None: 3}


def test_extend_key_map_keeps_old_ids_and_numbers_new_after_max(spark):
    reg = spark.createDataFrame(
        [("order", "a", 7), ("order", "b", 2), ("customer", "c", 0)], "entity string, natural_key string, surrogate_id long"
    )
    today = spark.createDataFrame(
        [("order", "z", 5), ("order", "a", 1), ("order", "y", 3), ("seller", "s", 0)],
        "entity string, natural_key string, _first long",
    )
    got = {(r.entity, r.natural_key): (r.surrogate_id, r.is_new) for r in keys.extend_key_map(reg, today).collect()}
    assert got == {
        ("order", "a"): (7, False), ("order", "b"): (2, False), ("customer", "c"): (0, False),
        ("order", "y"): (8, True), ("order", "z"): (9, True), ("seller", "s"): (0, True),
    }


def test_packed_keys_stay_different_and_unpack_to_the_same_text(spark):
    digits = "0123456789abcdef"
    texts = ["", "a", digits[:15], digits, digits + "0", digits * 2, digits.upper() * 2, digits * 2 + "\n", "0" * 32, "\0" * 16, "\0" * 15, "ção" * 4, None]
    df = spark.createDataFrame([(t,) for t in texts], "k string")
    got = df.select("k", keys.packed_key("k").alias("p")).select("k", "p", keys.unpacked_key("p").alias("back")).collect()
    assert all(r.k == r.back for r in got)
    assert len({None if r.p is None else bytes(r.p) for r in got}) == len(texts)
    assert [len(r.p) for r in got if r.k in (digits * 2, "0" * 32)] == [16, 16]


def test_new_keys_of_several_rows_are_numbered_by_their_first(spark):
    reg = spark.createDataFrame([("order", "a", 4)], "entity string, natural_key string, surrogate_id long")
    today = spark.createDataFrame(
        [("order", "b", 9), ("order", None, 3), ("order", "a", 0), ("order", "b", 1), ("order", "", 2), ("order", None, 8)],
        "entity string, natural_key string, _first long",
    )
    got = {(r.natural_key, r.surrogate_id) for r in keys.extend_key_map(reg, today).where("is_new").collect()}
    assert got == {("b", 5), ("", 6), (None, 7)}


def test_apply_key_map_unknown_becomes_null_and_rows_are_kept(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("q", 3)], "k string, v int")
    m = spark.createDataFrame([("a", 10)], "natural_key string, surrogate_id long")
    got = rows(keys.apply_key_map(df, "k", m))
    assert got == Counter([(None, 3), (10, 1), (10, 2)])


def test_change_sets_split_today(spark):
    today = spark.createDataFrame(
        [(1, "x", "p"), (2, "y", "q"), (3, "z", None), (None, "n", "r")], "id long, a string, b string"
    )
    target = spark.createDataFrame(
        [(1, "x", "p", 9), (2, "Y", "q", 9), (2, "y", "q", 8), (None, "n", "r", 9), (5, "w", "w", 9)],
        "id long, a string, b string, loaded long",
    )
    new = rows(incremental.new_rows(today, target, ["id"]))
    matched = rows(incremental.matched_rows(today, target, ["id"]))
    assert new == Counter([(3, "z", None)])
    assert matched == Counter([(1, "x", "p"), (2, "y", "q"), (None, "n", "r")])
    changed = rows(incremental.changed_rows(today, target, ["id"], ["a", "b"]))
    assert changed == Counter([(2, "y", "q")])
    m = incremental.match_rows(today, target, ["id"])
    assert m.columns == ["id", "a", "b", "a_final", "b_final", "loaded", "_merge"]
    merged = rows(m)
    assert merged[(2, "y", "q", "Y", "q", 9, "both")] == 1 and merged[(2, "y", "q", "y", "q", 8, "both")] == 1
    assert merged[(3, "z", None, None, None, None, "left_only")] == 1
    assert rows(incremental.split_by_match(m, "left_only")) == Counter([(3, "z", None, None, None, None, "left_only")])


def test_delete_and_upsert(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id long, v string")
    today = spark.createDataFrame([(2, "B"), (4, "D")], "id long, v string")
    keys_df = spark.createDataFrame([(1,), (9,)], "id long")
    assert rows(incremental.delete_by_keys(target, keys_df, ["id"])) == Counter([(2, "b"), (3, "c")])
    assert rows(incremental.upsert_rows(target, today, ["id"])) == Counter([(1, "a"), (3, "c"), (2, "B"), (4, "D")])
    again = incremental.upsert_rows(incremental.upsert_rows(target, today, ["id"]), today, ["id"])
    assert rows(again) == rows(incremental.upsert_rows(target, today, ["id"]))


def test_with_identity_follows_source_order(spark):
    df = spark.createDataFrame([("c", 30, 7), ("a", 10, 7), ("b", 20, 7)], "v string, _ord long, order_index long")
    got = [tuple(r) for r in incremental.with_identity(df, "_ord", "order_index", 5).orderBy("order_index").collect()]
    assert got == [(5, "a", 10), (6, "b", 20), (7, "c", 30)]


def test_drop_orphans_semantics(spark):
    child = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "k string, v int")
    parent = spark.createDataFrame([("a",), ("a",), (None,)], "pk string")
    assert rows(integrity.drop_orphans(child, [("k", parent, "pk")])) == Counter([("a", 1), ("a", 2)])


def test_sorted_distinct_orders_by_code_point_with_null_last(spark):
    vals = ["b", "B", "a", None, "é", "a", " a", "Z", None]
    df = spark.createDataFrame([(v,) for v in vals], "c string")
    got = [tuple(r) for r in profiling.sorted_distinct(df, "c").orderBy("position").collect()]
    expected = sorted({v for v in vals if v is not None})
    assert got == [(i + 1, v) for i, v in enumerate(expected)] + [(len(expected) + 1, None)]


def test_null_profile_counts_nan(spark):
    df = spark.createDataFrame([(None, 1.0, "x"), ("a", float("nan"), "y"), ("b", None, "z")], "s string, d double, t string")
    got = {(r.column_name, r.column_position): r.null_count for r in profiling.null_profile(df, "t1").collect()}
    assert got == {("s", 1): 1, ("d", 2): 2}


def test_quantiles_are_values_from_the_data(spark):
    df = spark.range(1, 1001).select(F.col("id").cast("double").alias("p"))
    got = {r.quantile: r.p for r in profiling.quantiles(df, "p", [0.5, 0.9, 0.99]).collect()}
    for q, v in got.items():
        assert abs(v - q * 1000) <= 5


def test_heavy_hitters_threshold(spark):
    df = spark.createDataFrame([("hot",)] * 30 + [(f"k{i}",) for i in range(70)], "s string")
    got = {r.s: r.share for r in profiling.heavy_hitters(df, "s", 0.05).collect()}
    assert got == {"hot": 0.3}


@pytest.mark.parametrize(
    "values,is_ts",
    [
        (["1/2/2017 3:04"] * 4, True),
        (["1/2/2017 3:04", "1/3/2017 3:04", "x", "y"], True),
        (["1/2/2017 3:04", "x", "y", "z"], False),
        (["1/2/2017 3:04", None, None, None], False),
    ],
)
def test_timestamp_vote(spark, values, is_ts):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    out = cleaning.clean_table(df)
    assert (dict(out.dtypes)["c"] == "timestamp_ntz") == is_ts


def test_clean_table_keeps_types_of_empty_table(spark):
    df = spark.createDataFrame([], "c string, n long")
    assert cleaning.clean_table(df).dtypes == df.dtypes


def test_clean_table_pinned_and_skip(spark):
    df = spark.createDataFrame([("ID1", "soon", "  HELLO world ")], "id string, d string, t string")
    out = cleaning.clean_table(df, timestamp_columns=["d"], skip=["id"]).collect()[0]
    assert tuple(out) == ("ID1", None, "Hello World")


def test_fill_drop_and_select(spark):
    df = spark.createDataFrame([(None, None, 1), ("x", 2.0, None)], "c string, w double, n long")
    filled = cleaning.fill_nulls(df, {"c": "N/A", "w": 0})
    assert [tuple(r) for r in filled.collect()] == [("N/A", 0.0, 1), ("x", 2.0, None)]
    assert cleaning.drop_incomplete(filled).count() == 1
    with pytest.raises(ValueError):
        cleaning.drop_columns(df, ["nope"])
    assert cleaning.select_by_suffix(df.withColumnRenamed("w", "w_final"), "_final").columns == ["w_final"]
