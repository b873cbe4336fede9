import json
import os

import pytest
from pyspark.sql import functions as F

from tidyload.plans.spec import declared_schema
from tidyload.sources.csv import read_csv_declared
from tidyload.sources.json_doc import read_json_document
from tidyload.sources.ordered import read_parquet_ordered
from tidyload.sources.staging import read_staged, stage_table
from tidyload.sources.table_store import TableStore


def test_parquet_order_spans_files_by_path_then_row(spark, scratch):
    for name, vals in (("b", [4, 5]), ("a", [1, 2, 3]), ("c", [6])):
        spark.createDataFrame([(v,) for v in vals], "v long").coalesce(1).write.parquet(f"{scratch}/{name}")
    paths = [f"{scratch}/{n}" for n in ("c", "a", "b")]
    df = read_parquet_ordered(spark, paths)
    got = [r.v for r in df.orderBy("_ord").collect()]
    assert got == [1, 2, 3, 4, 5, 6]


def test_csv_order_survives_many_splits(spark, scratch):
    n = 20000
    lines = ["k,v"] + [f"{i},{'x' * 20}" for i in range(n)]
    os.makedirs(f"{scratch}/csv")
    with open(f"{scratch}/csv/part.csv", "w") as f:
        f.write("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    try:
        df = read_csv_declared(spark, f"{scratch}/csv", "k long, v string")
        got = df.orderBy("_ord").select("k", "_ord").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert [r.k for r in got] == list(range(n))
    assert [r._ord for r in got] == list(range(n))


def test_csv_with_wrong_header_fails(spark, scratch):
    os.makedirs(f"{scratch}/bad")
    with open(f"{scratch}/bad/part.csv", "w") as f:
        f.write("k,w\n1,x\n")
    with pytest.raises(Exception):
        read_csv_declared(spark, f"{scratch}/bad", "k long, v string").collect()


def test_json_document_shapes(spark, scratch):
    # Made-up catalogue records for the test.
    recs = [
        {"product_id": "p2", "product_category_name": "NA", "product_name_length": 3, "product_description_length": None,
         "product_photos_qty": 1, "product_weight_g": 5.5, "product_length_cm": 1.0, "product_height_cm": 2.0, "product_width_cm": 3.0},
        {"product_id": "p1", "product_category_name": "cama", "product_name_length": None, "product_description_length": 4,
         "product_photos_qty": None, "product_weight_g": None, "product_length_cm": 1.0, "product_height_cm": None, "product_width_cm": 3.0},
    ]
    os.makedirs(f"{scratch}/j")
    with open(f"{scratch}/j/records.json", "w") as f:
        json.dump(recs, f, indent=2)
    with open(f"{scratch}/j/columns.json", "w") as f:
        json.dump({k: [r[k] for r in recs] for k in recs[0]}, f)
    schema = declared_schema("src_products")
    a = read_json_document(spark, f"{scratch}/j/records.json", schema)
    b = read_json_document(spark, f"{scratch}/j/columns.json", schema)
    assert [tuple(r) for r in a.orderBy("_ord").collect()] == [tuple(r) for r in b.orderBy("_ord").collect()]
    assert [r.product_id for r in a.orderBy("_ord").collect()] == ["p2", "p1"]


def test_stage_nulls_tokens_and_counts_them(spark, scratch):
    df = spark.createDataFrame([("NA", " NA", 1, 0), ("", None, 2, 1), ("ok", "null", 3, 2)], "a string, b string, n long, _ord long")
    res = stage_table(df, f"{scratch}/st", "t")
    assert (res.rows_staged, res.tokens_nulled) == (3, 3)
    got = [tuple(r) for r in read_staged(spark, f"{scratch}/st").orderBy("_ord").collect()]
    assert got == [(None, " NA", 1, 0), (None, None, 2, 1), ("ok", None, 3, 2)]


def test_table_store_commits(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    base = spark.createDataFrame([(1, "a")], "id long, v string")
    base.write.parquet(f"{scratch}/base")
    store.register("t", f"{scratch}/base")
    store.append("t", spark.createDataFrame([(2, "b")], "id long, v string"), commit_id="run1/t")
    store.append("t", spark.createDataFrame([(2, "b")], "id long, v string"), commit_id="run1/t")
    assert sorted(r.id for r in store.read("t").collect()) == [1, 2]
    current = store.read("t")
    store.replace("t", current.where(F.col("id") > 1), commit_id="run2/t")
    assert [r.id for r in store.read("t").collect()] == [2]
    assert [r.id for r in store.read("t", 1).collect()] in ([1, 2], [2, 1])
    assert store.versions("t") == [0, 1, 2]


def test_csv_type_inference_keeps_iso_dates_as_text(spark, scratch):
    from tidyload.sources.csv import read_csv_inferred

    os.makedirs(f"{scratch}/inf")
    with open(f"{scratch}/inf/x.csv", "w") as f:
        f.write("a,b,c,d\n01037,1.5,true,2017-01-01\nNA,2,false,x\n3,,True,y\n")
    df = read_csv_inferred(spark, f"{scratch}/inf")
    assert dict(df.dtypes) == {"a": "bigint", "b": "double", "c": "boolean", "d": "string", "_ord": "bigint"}
    assert [r.a for r in df.orderBy("_ord").collect()] == [1037, None, 3]


def test_json_lines(spark, scratch):
    os.makedirs(f"{scratch}/jl")
    with open(f"{scratch}/jl/part.json", "w") as f:
        f.write('{"product_id": "b"}\n{"product_id": "a"}\n')
    df = read_json_document(spark, f"{scratch}/jl/part.json", declared_schema("src_products"))
    assert [r.product_id for r in df.orderBy("_ord").collect()] == ["b", "a"]


def test_compact_keeps_content(spark, scratch):
    store = TableStore(spark, f"{scratch}/cstore")
    for i in range(3):
        store.append("t", spark.createDataFrame([(i,)], "id long"), commit_id=f"c{i}")
    assert len(store.snapshot("t")["parts"]) == 3
    store.compact("t", partitions=1)
    assert len(store.snapshot("t")["parts"]) == 1
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1, 2]


def test_facts_describe_rows_before_they_are_finished(spark, scratch):
    store = TableStore(spark, f"{scratch}/facts")
    store.append("t", spark.range(5), observed={"top": F.max("id")})
    assert store.facts("t") == {"top": 4}
    store.append("t", spark.range(0), observed={"top": F.max("id")})
    assert store.facts("t") == {"top": 4}  # nothing new was seen
    rows = store.read("t").withColumn("odd", F.col("id") % 2 == 1)
    store.replace("t", rows, observed={"odd": F.count_if("odd")}, finish=lambda df: df.where("odd").drop("odd"))
    assert store.facts("t") == {"odd": 2} and store.snapshot("t")["rows"] == 2
    assert sorted(r.id for r in store.read("t").collect()) == [1, 3]
