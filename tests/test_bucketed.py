"""Matching against bucketed warehouse tables: right rows, and no shuffle of what is stored."""

import uuid

from pyspark.sql import functions as F

from tidyload.sources.bucketed import append_bucketed, attach_bucketed, rows_not_held, write_bucketed


def test_stored_rows_stay_where_they_are(spark, scratch):
    name, keys = f"held_{uuid.uuid4().hex}", ["a", "b"]
    stored = spark.range(1000).select((F.col("id") % 100).alias("a"), F.col("id").alias("b"), F.lit("it's").alias("c d"))
    held = write_bucketed(stored, name, f"{scratch}/it's", keys, 6)
    today = spark.createDataFrame([(1, 1, "x"), (1, 2, "x"), (None, 1, "x"), (7, 7, "y"), (1, 2, "x")], "a long, b long, `c d` string")
    again = attach_bucketed(spark, f"{name}_again", f"{scratch}/it's", keys, 6)
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with a table of many terabytes
    try:
        for table in (held, again):
            new = rows_not_held(today, table, keys)
            plan = new._jdf.queryExecution().executedPlan().toString()
            assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan
            assert sorted(map(str, (r.a for r in new.collect()))) == ["1", "1", "None"]
        append_bucketed(new, f"{name}_again")
        spark.catalog.refreshTable(name)
        assert [r.a for r in rows_not_held(today, spark.table(name), keys).collect()] == [None]
        assert spark.table(name).count() == 1003
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
