"""Repairs of a standing warehouse, and the history of changing rows."""

from pyspark.sql import functions as F

from tidyload.operators.history import version_history
from tidyload.plans import jobs, repair
from tidyload.plans.etl import DailyEtl
from tidyload.plans.spec import SPECS
from tidyload.sources.table_store import TableStore


def plain_orphans(tables):
    """Remove rows without parents again and again until none is left; returns the rest."""
    rest, changed = {t: list(rows) for t, rows in tables.items()}, True
    while changed:
        changed = False
        for table, spec in SPECS.items():
            keys = [(c, {r[k] for r in rest[p]}) for c, p, k in spec.parents]
            kept = [r for r in rest[table] if all(r[c] in held for c, held in keys)]
            changed |= len(kept) < len(rest[table])
            rest[table] = kept
    return rest


def test_rows_without_parents_are_moved_with_all_that_hangs_on_them(spark, sf001, scratch):
    etl = jobs.standing_run(spark, sf001, scratch)
    etl.run()
    # Without some customers and sellers there are orphans of every kind.
    for table, condition in (("customers", "customer_id % 7 <> 0"), ("sellers", "seller_id % 5 <> 0")):
        etl.warehouse.replace(table, etl.warehouse.read(table).where(condition))
    before = {t: etl.warehouse.read(s.target).collect() for t, s in SPECS.items()}
    rest = plain_orphans(before)
    store = TableStore(spark, f"{scratch}/quarantine")
    removed = {t: df.collect() for t, df in repair.quarantine_orphans(etl, store).items()}
    assert removed["src_orders"] and removed["src_order_items"] and removed["src_order_payments"]
    for table, spec in SPECS.items():
        after = etl.warehouse.read(spec.target).collect()
        assert sorted(map(repr, after)) == sorted(map(repr, rest[table]))
        moved = removed.get(table, [])
        both = [tuple(r) for r in after] + [tuple(r)[:-1] for r in moved]
        assert sorted(map(repr, both)) == sorted(repr(tuple(r)) for r in before[table])
        for r in moved:
            lacks = [SPECS[p].export for c, p, k in spec.parents if r[c] not in {x[k] for x in rest[p]}]
            assert r["missing_parents"] == ",".join(sorted(lacks))
    versions = {s.target: etl.warehouse.versions(s.target) for s in SPECS.values()}
    again = repair.quarantine_orphans(DailyEtl(spark, etl.sources, etl.workspace, etl.registry, etl.warehouse), store)
    assert all(df.isEmpty() for df in again.values())
    assert {s.target: etl.warehouse.versions(s.target) for s in SPECS.values()} == versions


def test_orphans_name_each_missing_parent(spark):
    rows = spark.createDataFrame([(1, 1), (1, 9), (9, 1), (9, 9), (None, 1), (1, 1)], "a int, b int")
    a, b = spark.createDataFrame([(1,), (1,)], "k int"), spark.createDataFrame([(1,), (None,)], "k int")
    found = repair.with_missing_parents(rows, [("a", a, "k", "zebras"), ("b", b, "k", "apes")]).collect()
    assert sorted((str(r.a), r.b, r.missing_parents) for r in found) == [
        ("1", 1, ""), ("1", 1, ""), ("1", 9, "apes"), ("9", 1, "zebras"), ("9", 9, "apes,zebras"), ("None", 1, "zebras"),
    ]


def test_a_registry_is_recovered_with_the_ids_it_gave(spark, sf01):
    recovered = repair.recover_key_registry(spark, sf01)
    for ids in ("natural_key", "surrogate_id"):
        assert recovered.groupBy("entity", ids).count().where("count > 1").isEmpty()
    stored = spark.read.parquet(f"{sf01}/key_registry.parquet")
    known = recovered.join(stored.select("entity", "natural_key", F.col("surrogate_id").alias("was")), ["entity", "natural_key"])
    right, total = known.select(F.count_if(F.col("was") == F.col("surrogate_id")), F.count("*")).first()
    assert total > 100 and right > 0.95 * total


def test_disputed_pairs_are_left_out(spark):
    votes = {("a", 1): 3, ("a", 2): 2, ("b", 2): 2, ("c", 3): 1, ("d", 4): 2, ("d", 5): 2, ("e", 4): 1}
    rows = [("order", k, i) for (k, i), n in votes.items() for _ in range(n)] + [("seller", "a", 2)]
    found = repair.undisputed_pairs(spark.createDataFrame(rows, "entity string, natural_key string, surrogate_id long"))
    assert {tuple(r) for r in found.collect()} == {("order", "a", 1), ("order", "c", 3), ("seller", "a", 2)}


def test_versions_follow_each_other_without_gap(spark):
    rows = [("x", "new", 1, 0), ("x", "new", 2, 1), ("x", None, 3, 2), ("x", None, 4, 3), ("x", "new", 5, 4)]
    rows += [("x", "lost", 5, 5), ("x", "new", 6, 6), ("y", None, 1, 7), ("y", None, None, 8)]
    df = spark.createDataFrame(rows, "id string, state string, seen int, _ord long")
    found = sorted((tuple(r) for r in version_history(df, ["id"], "seen").collect()), key=lambda r: (r[0], r[2] or 0))
    assert found == [("x", "new", 1, 3), ("x", None, 3, 5), ("x", "lost", 5, 6), ("x", "new", 6, None), ("y", None, None, None)]
    assert version_history(df.limit(0), ["id"], "seen").isEmpty()
