"""A registry in groups of keys gives the same ids from a part of its files."""

from pyspark.sql import functions as F

from tidyload.operators.grouped_keys import lookup_ids, write_grouped


def test_a_small_batch_reads_a_few_groups(spark, scratch):
    ids = spark.range(2000).select(
        F.when(F.col("id") % 2 == 0, "order").otherwise("seller").alias("entity"),
        F.concat(F.lit("k"), F.expr("id div 2")).alias("natural_key"), F.col("id").alias("surrogate_id"),
    )
    path = f"{scratch}/registry"
    write_grouped(ids, path, 50)
    batch = spark.createDataFrame([("k3",), ("k3",), ("k999",), ("unknown",), (None,)], "key string")
    found = lookup_ids(batch, "key", path, "order", 50)
    assert {tuple(r) for r in found.collect()} == {("k3", 6), ("k999", 1998)} and found.count() == 2
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "key_group" in plan.split("PartitionFilters:")[1].split("PushedFilters")[0]
    assert lookup_ids(batch.limit(0), "key", path, "order", 50).isEmpty()
    assert lookup_ids(spark.range(1000).select(F.concat(F.lit("k"), "id").alias("key")), "key", path, "seller", 50).count() == 1000
