"""Ready-to-run jobs over a folder of source exports, one function per job.

Every job takes ``(spark, source_dir)``, where ``source_dir`` holds the raw exports as
``<table>.parquet`` (plus the warehouse's ``key_registry`` and ``dw_orders`` where a job loads),
runs in a fresh folder under ``spark.checkpoint.dir``, and returns its result as a DataFrame.
Jobs that write (staging, transformed tables, registry, warehouse) do so before returning.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyload.functions.text import normalize_text, strip_whitespace
from tidyload.functions.timestamps import parse_timestamp
from tidyload.operators import cleaning, dedup, grouped_keys, history, incremental, integrity, keys, profiling
from tidyload.plans.etl import (
    REGISTRY,
    DailyEtl,
    delivered_sources,
    parquet_sources,
    run_concurrently,
    take_over_warehouse,
    without_internal,
)
from tidyload.plans.spec import ORDER_TIMESTAMPS, SOURCE_TABLES, SPECS
from tidyload.session import new_run_dir
from tidyload.sources import bucketed
from tidyload.sources.ordered import ORD, data_columns
from tidyload.sources.staging import stage_report
from tidyload.sources.table_store import TableStore

# Sources a cleaned order line depends on, and the entities whose keys it carries.
KEYED_ITEM_SOURCES = ("src_order_items", "src_orders", "src_products", "src_sellers")
ITEM_SOURCES = (*KEYED_ITEM_SOURCES, "src_customers")
ITEM_ENTITIES = ("order", "customer", "product", "seller")
ENTITY_TABLES = ("src_customers", "src_orders", "src_products", "src_sellers", "src_order_reviews")

ORDER_COLUMNS = [
    "order_id",
    "customer_id",
    "order_status",
    *ORDER_TIMESTAMPS,
]


def daily_run(
    spark: SparkSession,
    source_dir: str,
    label: str,
    with_registry: bool = False,
    with_warehouse: bool = False,
    workspace: str | None = None,
    run_id: str | None = None,
    tables: tuple[str, ...] = (),
    entities: tuple[str, ...] = (),
    staging: str = "write",
) -> DailyEtl:
    """A ``DailyEtl`` over ``source_dir`` in a fresh workspace.

    With ``with_registry`` the stored ``key_registry`` export becomes version 0 of the run's
    registry; with ``with_warehouse`` the ``dw_orders`` export becomes version 0 of the
    warehouse ``orders`` table. Both stay read-only; commits go to the workspace.
    """
    ws = workspace or new_run_dir(spark, label)
    registry = warehouse = None
    if with_registry:
        registry = TableStore(spark, f"{ws}/registry")
        registry.register(REGISTRY, f"{source_dir.rstrip('/')}/key_registry.parquet")
    if with_warehouse:
        warehouse = TableStore(spark, f"{ws}/warehouse")
        warehouse.register("orders", f"{source_dir.rstrip('/')}/dw_orders.parquet")
    etl = DailyEtl(
        spark, parquet_sources(source_dir), ws, registry, warehouse, run_id=run_id, staging=staging
    )
    # Stage every table the job reads at once (their jobs overlap), and extend the registry
    # for every entity it numbers in one commit.
    if tables:
        etl.stage(tables)
    if entities and registry is not None:
        etl.extend_registry(entities)
    return etl


# ============================================================================ staging
def stage_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land all eight sources in staging; one line per table with rows and nulled tokens."""
    etl = daily_run(spark, source_dir, "stage")
    return stage_report(spark, etl.stage())


def quarantine_unparseable_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split staged orders into valid rows and a quarantine with the first failing column.

    Writes ``valid`` and ``quarantine`` tables to the run's workspace and returns the
    quarantine. A row fails when the purchase time is missing or unparseable, or another
    date is present but unparseable.
    """
    etl = daily_run(spark, source_dir, "quarantine", staging="view")
    staged = etl.staged("src_orders")
    purchase = "order_purchase_timestamp"
    checks = [(purchase, parse_timestamp(purchase).isNull())] + [
        (c, F.col(c).isNotNull() & parse_timestamp(c).isNull()) for c in ORDER_TIMESTAMPS[1:]
    ]
    reason = F.lit(None).cast("string")
    for name, failed in reversed(checks):
        reason = F.when(failed, F.lit(name)).otherwise(reason)
    flagged = staged.withColumn("reason", reason)
    flagged.where("reason IS NULL").drop("reason").write.mode("overwrite").parquet(
        f"{etl.workspace}/valid/src_orders"
    )
    q_path = f"{etl.workspace}/quarantine/src_orders"
    flagged.where("reason IS NOT NULL").write.mode("overwrite").parquet(q_path)
    return without_internal(spark.read.parquet(q_path))


# ============================================================================ transforms
def _transform(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    etl = daily_run(spark, source_dir, f"transform-{table}")
    return without_internal(etl.transformed(table))


def transform_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned customers with per-run surrogate keys."""
    return _transform(spark, source_dir, "src_customers")


def transform_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned orders: per-run keys, parsed dates, orphans and incomplete rows dropped."""
    return _transform(spark, source_dir, "src_orders")


def transform_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned order lines with order, product and seller keys mapped."""
    return _transform(spark, source_dir, "src_order_items")


def transform_order_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned payments; case and spacing variants merge in the second de-duplication."""
    return _transform(spark, source_dir, "src_order_payments")


def transform_order_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned reviews with review and order keys mapped."""
    return _transform(spark, source_dir, "src_order_reviews")


def transform_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned products with default category and weight filled."""
    return _transform(spark, source_dir, "src_products")


def transform_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned sellers with default city and state filled."""
    return _transform(spark, source_dir, "src_sellers")


def transform_geolocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """One cleaned observation per postal prefix (read as an integer)."""
    return _transform(spark, source_dir, "src_geolocation")


def transform_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean all eight tables; returns one line per table with its row and column counts."""
    etl = daily_run(spark, source_dir, "transform-all")
    out = etl.transform_all()
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(t).alias("table_name"),
            F.lit(SPECS[t].target).alias("target"),
            "rows",
            F.lit(len(data_columns(df))).cast("long").alias("columns"),
        )
        for t, df in out.items()
    ]
    res = parts[0]
    for p in parts[1:]:
        res = res.unionByName(p)
    return res


# ============================================================================ loads
def load_new_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Insert-only load of today's new orders into the warehouse orders table."""
    etl = daily_run(spark, source_dir, "load-orders", with_registry=True, with_warehouse=True, tables=("src_orders", "src_customers"), entities=("order", "customer"))
    run_concurrently(etl.transformed, ["src_customers", "src_orders"])
    etl.load("src_customers")  # parents before children
    return etl.load("src_orders").select(*ORDER_COLUMNS)


def load_orders_by_bucket(spark: SparkSession, source_dir: str, buckets: int = 64) -> DataFrame:
    """Insert-only load of today's new orders into a warehouse table stored in buckets of the order id.

    Finding what is new reads the stored ids where they are and shuffles today's rows only. Returns the
    appended orders.
    """
    etl = daily_run(spark, source_dir, "load-bucketed", with_registry=True, with_warehouse=True, tables=("src_orders", "src_customers"), entities=("order", "customer"))
    table = f"orders_{uuid.uuid4().hex}"
    held = bucketed.write_bucketed(etl.warehouse.read("orders"), table, f"{etl.workspace}/bucketed/orders", ["order_id"], buckets)
    new = bucketed.rows_not_held(etl.todays_rows("src_orders"), held, ["order_id"]).withColumn("loaded_at", etl.run_time_literal())
    new.write.parquet(f"{etl.workspace}/new/orders")
    appended = spark.read.parquet(f"{etl.workspace}/new/orders")
    bucketed.append_bucketed(appended, table)
    return appended.select(*ORDER_COLUMNS)


def rerun_load_noop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load today's orders, then run the same load again: the second run appends nothing."""
    first = daily_run(spark, source_dir, "rerun", with_registry=True, with_warehouse=True, tables=("src_orders", "src_customers"), entities=("order", "customer"))
    first.load("src_orders")
    second = DailyEtl(
        spark, first.sources, first.workspace + "/second", first.registry, first.warehouse
    )
    return second.load("src_orders").select(*ORDER_COLUMNS)


def resume_interrupted_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restart a load that stopped part-way; the warehouse ends up whole, without doubles.

    The first attempt stores the extended registry and writes the new orders' data folder,
    then stops before committing it (as a crash mid-append would). The restart with the
    same run id finds the registry commit and reuses its ids, writes and commits the orders
    once (the uncommitted folder is never read), and a further restart finds the commit and
    skips the table.
    """
    etl = daily_run(spark, source_dir, "resume", with_registry=True, with_warehouse=True)
    etl.extend_registry(["order", "customer"])
    etl.warehouse.write_uncommitted("orders", without_internal(etl.rows_to_load("src_orders")))
    for _ in range(2):
        again = DailyEtl(spark, etl.sources, etl.workspace, etl.registry, etl.warehouse, run_id=etl.run_id)
        again.load("src_orders")
    return etl.warehouse.read("orders").select(*ORDER_COLUMNS)


def load_all_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all eight tables, parents first; one line per warehouse table with rows appended."""
    etl = daily_run(spark, source_dir, "load-all", with_registry=True, with_warehouse=True)
    etl.stage()
    loaded = etl.load_all()
    return _load_summary(spark, etl, loaded)


def load_all_tables_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows that the first full load appends to each warehouse table when only orders are held."""
    etl = daily_run(spark, source_dir, "load-all-rows", with_registry=True, with_warehouse=True)
    etl.run()
    rows = [(s.export, etl.warehouse.snapshot(s.target)["rows"]) for s in SPECS.values()]
    return spark.createDataFrame(rows, "table_name string, rows_appended bigint")


def run_daily_etl(
    spark: SparkSession, source_dir: str, home: str | None = None, run_id: str | None = None
) -> DataFrame:
    """The scheduled job: stage, transform and load; one summary line per warehouse table.

    ``home`` is the folder that outlives the run: its warehouse, key registry and table of staged
    copies are read and extended by every run, so a run over unchanged sources appends nothing. A
    first run there starts from the ``key_registry`` and ``dw_`` exports. A stopped run is
    continued by giving its ``run_id`` again. Without ``home`` the run stands alone. With ``home``
    each source may be delivered as Parquet, CSV or JSON.
    """
    if home is None:
        etl = daily_run(spark, source_dir, "daily", with_registry=True, with_warehouse=True, run_id=run_id)
    else:
        etl = standing_run(spark, source_dir, home, run_id)
    return _load_summary(spark, etl, etl.run())


def standing_run(spark: SparkSession, source_dir: str, home: str, run_id: str | None = None) -> DailyEtl:
    """A run whose warehouse, registry and staged tables live in ``home``; its working files are its own."""
    registry, warehouse, staged = (TableStore(spark, f"{home.rstrip('/')}/{n}") for n in ("registry", "warehouse", "staging"))
    registry.register(REGISTRY, f"{source_dir.rstrip('/')}/key_registry.parquet")
    take_over_warehouse(warehouse, source_dir)
    workspace = f"{home.rstrip('/')}/runs/{uuid.uuid4().hex}"
    return DailyEtl(
        spark, delivered_sources(spark, source_dir), workspace, registry, warehouse, run_id=run_id, staged_tables=staged
    )


def load_existing_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Insert-only load of all tables into the warehouse that earlier loads filled; one row per appended row."""
    return existing_warehouse_load(spark, source_dir, new_run_dir(spark, "load-existing"))


def existing_warehouse_load(spark: SparkSession, source_dir: str, home: str) -> DataFrame:
    """One daily load into the warehouse of ``home``, whose first run starts from the ``dw_`` exports.

    Returns the key and the identity number of every row appended by this run.
    """
    etl = standing_run(spark, source_dir, home)
    parts = []
    for table, rows in etl.run().items():
        spec, none = SPECS[table], F.lit(None)
        number = {"src_order_items": "order_item_id", "src_order_payments": "payment_sequential"}.get(table)
        parts.append(
            rows.select(
                F.lit(spec.export).alias("table_name"),
                F.col(spec.load_key[0]).cast("long").alias("row_key"),
                (F.col(number) if number else none).cast("long").alias("item_number"),
                (F.col(spec.identity) if spec.identity else none).cast("long").alias("identity"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def upsert_all_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Today's rows as updates of all warehouse tables; one line per table with rows deleted, inserted and left."""
    return warehouse_update(standing_run(spark, source_dir, new_run_dir(spark, "upsert-all")))


def warehouse_update(etl: DailyEtl) -> DataFrame:
    """Update every warehouse table of ``etl``, parents first, after the extended registry is stored."""
    etl.transform_all()
    counts = etl.parents_first(etl.upsert)
    rows = [(SPECS[t].export, c["deleted"], c["inserted"], c["kept"] + c["inserted"]) for t, c in counts.items()]
    return etl.spark.createDataFrame(rows, "table_name string, rows_deleted bigint, rows_inserted bigint, rows_after bigint")


def _load_summary(spark: SparkSession, etl: DailyEtl, loaded: dict[str, DataFrame]) -> DataFrame:
    rows = []
    for t, _ in loaded.items():
        target = SPECS[t].target
        snap = etl.warehouse.snapshot(target)
        rows.append((t, target, int(snap.get("rows") or 0), int(snap["version"])))
    return spark.createDataFrame(
        rows, "table_name string, target string, rows_appended bigint, version bigint"
    )


def upsert_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace warehouse orders that appear today and insert the rest; returns the new table."""
    etl = daily_run(spark, source_dir, "upsert", with_registry=True, with_warehouse=True, tables=("src_orders", "src_customers"), entities=("order", "customer"))
    etl.upsert("src_orders")
    return etl.warehouse.read("orders").select(*ORDER_COLUMNS)


def new_order_items_today(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned order lines (registry keys) of orders the warehouse does not hold yet."""
    etl = daily_run(spark, source_dir, "new-items", with_registry=True, with_warehouse=True, tables=ITEM_SOURCES, entities=ITEM_ENTITIES)
    items = etl.transformed("src_order_items")
    return without_internal(incremental.new_rows(items, etl.warehouse.read("orders"), ["order_id"]))


def append_with_identity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append today's new order lines to an empty lines table, numbering order_index."""
    etl = daily_run(spark, source_dir, "identity", with_registry=True, with_warehouse=True, tables=ITEM_SOURCES, entities=ITEM_ENTITIES)
    items = etl.transformed("src_order_items")
    new = incremental.new_rows(items, etl.warehouse.read("orders"), ["order_id"])
    table = "orderItems"
    first = 1
    if etl.warehouse.exists(table):
        first = (etl.warehouse.read(table).agg(F.max("order_index")).collect()[0][0] or 0) + 1
    numbered = incremental.with_identity(new, ORD, "order_index", first)
    etl.warehouse.append(table, without_internal(numbered), commit_id=f"{etl.run_id}/append/{table}")
    return etl.warehouse.read(table)


def backfill_daily_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the orders load day by day: each day sees the rows that had arrived by then.

    Days are the calendar dates of ``ingest_ts``. Each day's load is one insert-only run
    against the registry and warehouse the earlier days left behind. Returns one line per
    day with the orders appended and the new keys registered.
    """
    from tidyload.plans.backfill import backfill_orders

    return backfill_orders(spark, source_dir)


# ============================================================================ change sets
def _today_with_registry(spark: SparkSession, source_dir: str, label: str) -> tuple[DailyEtl, DataFrame, DataFrame]:
    etl = daily_run(
        spark, source_dir, label, with_registry=True, with_warehouse=True,
        tables=("src_orders", "src_customers"), entities=("order", "customer"),
    )
    today = without_internal(etl.transformed("src_orders"))
    return etl, today, etl.warehouse.read("orders")


def match_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Today's orders left-joined to the warehouse rows of the same order, with _merge."""
    _, today, dw = _today_with_registry(spark, source_dir, "match")
    return incremental.match_rows(today, dw, ["order_id"])


def matched_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Today's orders the warehouse already holds, with today's values."""
    _, today, dw = _today_with_registry(spark, source_dir, "matched")
    return incremental.matched_rows(today, dw, ["order_id"])


def changed_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Today's orders the warehouse holds with a different customer, status or date."""
    _, today, dw = _today_with_registry(spark, source_dir, "changed")
    compare = ["customer_id", "order_status", *ORDER_TIMESTAMPS]
    return incremental.changed_rows(today, dw, ["order_id"], compare)


def _todays_customers(spark: SparkSession, source_dir: str, label: str) -> DataFrame:
    etl = daily_run(spark, source_dir, label, with_registry=True, tables=("src_customers",), entities=("customer",))
    return without_internal(cleaning.drop_columns(etl.transformed("src_customers"), ["customer_unique_id"]))


def drop_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Today's cleaned customers as the warehouse takes them, without the person id."""
    return _todays_customers(spark, source_dir, "drop-columns")


def select_by_suffix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The warehouse's values of the customers that today's run would replace."""
    held = spark.read.parquet(f"{source_dir.rstrip('/')}/dw_customers.parquet")
    matched = incremental.match_rows(_todays_customers(spark, source_dir, "suffix"), held, ["customer_id"])
    both = incremental.split_by_match(matched, "both")
    return both.select("customer_id", *cleaning.select_by_suffix(both, "_final").columns)


def split_by_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Today's customers as insertions and updates, by whether the warehouse holds them."""
    today = _todays_customers(spark, source_dir, "split")
    held = spark.read.parquet(f"{source_dir.rstrip('/')}/dw_customers.parquet").select("customer_id")
    matched = incremental.match_rows(today, held, ["customer_id"])
    sets = {"insertions": "left_only", "updates": "both"}
    parts = [
        incremental.split_by_match(matched, value).select(F.lit(name).alias("change_set"), *today.columns)
        for name, value in sets.items()
    ]
    return parts[0].unionByName(parts[1])


def upsert_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the warehouse lines of orders seen today by today's lines; returns the whole table.

    Lines that an order no longer has go too. New rows are numbered after the largest order_index.
    """
    etl = daily_run(
        spark, source_dir, "upsert-lines", with_registry=True, with_warehouse=True,
        tables=("src_order_items", "src_orders", "src_products", "src_sellers"), entities=("order", "product", "seller"),
    )
    take_over_warehouse(etl.warehouse, source_dir, ["src_order_items"])
    etl.upsert("src_order_items")
    return etl.warehouse.read("orderItems")


def new_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged customers (first row per id) whose id the registry has never seen."""
    etl = daily_run(spark, source_dir, "new-rows", with_registry=True, staging="view")
    first = dedup.dedup_first(etl.staged("src_customers"), ["customer_id"])
    reg = etl.registry.read(REGISTRY).where(F.col("entity") == "customer").select(
        F.col("natural_key").alias("customer_id")
    )
    return without_internal(incremental.new_rows(first, reg, ["customer_id"]))


def delete_by_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delete from the warehouse every order whose source status is 'canceled'.

    The key set is a DataFrame joined against the table, never text in a query; the result is
    written to a new folder and then switched in.
    """
    etl = daily_run(spark, source_dir, "delete", with_registry=True, with_warehouse=True, staging="view")
    staged = etl.staged("src_orders")
    canceled = staged.where(F.lower(strip_whitespace("order_status")) == "canceled").select(
        F.col("order_id").alias("natural_key")
    )
    reg = etl.registry.read(REGISTRY).where(F.col("entity") == "order")
    doomed = reg.join(canceled, "natural_key", "left_semi").select(
        F.col("surrogate_id").alias("order_id")
    )
    current = etl.warehouse.read("orders")
    etl.warehouse.replace(
        "orders", incremental.delete_by_keys(current, doomed, ["order_id"]),
        commit_id=f"{etl.run_id}/delete/orders",
    )
    return etl.warehouse.read("orders")


# ============================================================================ keys
def build_key_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order keys of today's staged orders numbered by first appearance from 0."""
    etl = daily_run(spark, source_dir, "build-keys", staging="view")
    # De-duplication keeps the first row of every key, so all rows give the same numbers.
    return keys.build_key_map(etl.staged("src_orders"), "order_id").select("natural_key", "surrogate_id")


def extend_key_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored registry extended with today's new keys of all five entities; stored.

    The new keys are appended to the registry before anything reads it; the result flags
    the rows of the commits this run added as new.
    """
    etl = daily_run(spark, source_dir, "extend-keys", with_registry=True, tables=ENTITY_TABLES)
    before = etl.registry.snapshot(REGISTRY)["parts"]
    etl.extend_registry(["customer", "order", "product", "seller", "review"])
    added = [p for p in etl.registry.snapshot(REGISTRY)["parts"] if p not in before]
    cols = ["entity", "natural_key", "surrogate_id"]
    out = spark.read.parquet(*before).select(*cols, F.lit(False).alias("is_new"))
    if added:
        out = out.unionByName(spark.read.parquet(*added).select(*cols, F.lit(True).alias("is_new")))
    return out


def apply_key_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every staged order line with order, product and seller ids replaced by registry ids."""
    etl = daily_run(spark, source_dir, "apply-keys", with_registry=True, tables=KEYED_ITEM_SOURCES, entities=("order", "product", "seller"))
    items = etl.staged("src_order_items")
    for column, entity in (("order_id", "order"), ("product_id", "product"), ("seller_id", "seller")):
        items = keys.apply_key_map(items, column, etl.key_map(entity))
    return without_internal(items)


def registry_lookup_by_group(spark: SparkSession, source_dir: str, groups: int = 64) -> DataFrame:
    """The registry ids of the orders that arrived last, read from only those groups of keys that they are in.

    The batch holds all orders with the newest ``ingest_ts``, as a stream would bring them.
    """
    etl = daily_run(spark, source_dir, "grouped-registry", with_registry=True, staging="view")
    path = f"{etl.workspace}/grouped_registry"
    grouped_keys.write_grouped(etl.registry.read(REGISTRY), path, groups)
    orders = etl.staged("src_orders").select("order_id", "ingest_ts")
    batch = orders.join(orders.agg(F.max("ingest_ts").alias("ingest_ts")), "ingest_ts", "left_semi")
    return grouped_keys.lookup_ids(batch, "order_id", path, "order", groups)


# ============================================================================ operators
def drop_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged order lines whose order, product and seller exist in their staged sources."""
    etl = daily_run(spark, source_dir, "orphans", tables=KEYED_ITEM_SOURCES, staging="view")
    items = etl.staged("src_order_items")
    links = [
        ("order_id", etl.staged("src_orders"), "order_id"),
        ("product_id", etl.staged("src_products"), "product_id"),
        ("seller_id", etl.staged("src_sellers"), "seller_id"),
    ]
    return without_internal(integrity.drop_orphans(items, links))


def drop_orphans_cascade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned order lines whose order (with its customer), product and seller survived."""
    etl = daily_run(spark, source_dir, "cascade", tables=ITEM_SOURCES)
    orders = integrity.drop_orphans(
        etl.transformed("src_orders"), [("customer_id", etl.transformed("src_customers"), "customer_id")]
    )
    links = [
        ("order_id", orders, "order_id"),
        ("product_id", etl.transformed("src_products"), "product_id"),
        ("seller_id", etl.transformed("src_sellers"), "seller_id"),
    ]
    return without_internal(integrity.drop_orphans(etl.transformed("src_order_items"), links))


def dedup_first(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first staged order line per (order_id, order_item_id) in source order."""
    etl = daily_run(spark, source_dir, "dedup-first", staging="view")
    return without_internal(dedup.dedup_first(etl.staged("src_order_items"), ["order_id", "order_item_id"]))


def dedup_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged payments without rows that repeat an earlier row in every column."""
    etl = daily_run(spark, source_dir, "dedup-rows", staging="view")
    return without_internal(dedup.dedup_rows(etl.staged("src_order_payments")))


def fill_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged products with default category 'N/A' and weight 0 filled in."""
    etl = daily_run(spark, source_dir, "fill", staging="view")
    return without_internal(cleaning.fill_nulls(etl.staged("src_products"), SPECS["src_products"].fills))


def drop_incomplete(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged reviews with a value in every column."""
    etl = daily_run(spark, source_dir, "incomplete", staging="view")
    return without_internal(cleaning.drop_incomplete(etl.staged("src_order_reviews")))


def clean_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged orders with every text column voted timestamp or cleaned as text."""
    etl = daily_run(spark, source_dir, "clean", staging="view")
    return without_internal(cleaning.clean_table(etl.staged("src_orders")))


def clean_table_pinned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged orders cleaned with a fixed schema: four dates parsed, ids untouched."""
    etl = daily_run(spark, source_dir, "clean-pinned", staging="view")
    return without_internal(
        cleaning.clean_table(
            etl.staged("src_orders"),
            timestamp_columns=ORDER_TIMESTAMPS,
            skip=("order_id", "customer_id"),
        )
    )


def order_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each order with the time it was valid, which updates would overwrite."""
    etl = daily_run(spark, source_dir, "order-history", staging="view")
    orders = cleaning.clean_table(etl.staged("src_orders"), ORDER_TIMESTAMPS, skip=("order_id", "customer_id"))
    return history.version_history(orders, ["order_id"], "ingest_ts")


def _distinct_texts(etl: DailyEtl, columns: list[tuple[str, str]]) -> DataFrame:
    parts = [etl.staged(t).select(F.col(c).alias("raw_text")) for t, c in columns]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("raw_text").isNotNull()).distinct()


def parse_timestamp_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct text timestamp of orders, lines and reviews with its parsed value."""
    etl = daily_run(spark, source_dir, "parse-ts", tables=("src_orders", "src_order_items", "src_order_reviews"), staging="view")
    cols = [("src_orders", c) for c in ORDER_TIMESTAMPS] + [
        ("src_order_items", "shipping_limit_date"),
        ("src_order_reviews", "review_creation_date"),
        ("src_order_reviews", "review_answer_timestamp"),
    ]
    texts = _distinct_texts(etl, cols)
    return texts.select("raw_text", parse_timestamp("raw_text").alias("parsed"))


def normalize_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct city name and review message with its normalised form."""
    etl = daily_run(spark, source_dir, "normalize", tables=("src_customers", "src_sellers", "src_geolocation", "src_order_reviews"), staging="view")
    cols = [
        ("src_customers", "customer_city"),
        ("src_sellers", "seller_city"),
        ("src_geolocation", "geolocation_city"),
        ("src_order_reviews", "review_comment_message"),
    ]
    texts = _distinct_texts(etl, cols)
    return texts.select("raw_text", normalize_text("raw_text").alias("normalized"))


# ============================================================================ profiles
def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns holding nulls in each staged table, with counts."""
    etl = daily_run(spark, source_dir, "null-profile", tables=SOURCE_TABLES, staging="view")
    parts = [profiling.null_profile(without_internal(etl.staged(t)), t) for t in SOURCE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sorted_distinct_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct staged product categories, ascending by code point, null last."""
    etl = daily_run(spark, source_dir, "categories", staging="view")
    return profiling.sorted_distinct(etl.staged("src_products"), "product_category_name")


def detect_timestamp_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Timestamp vote per staged table and candidate text column, after the first keep-first."""
    from tidyload.plans.transform import first_pass

    etl = daily_run(spark, source_dir, "detect-ts", tables=SOURCE_TABLES, staging="view")
    parts = []
    for t in SOURCE_TABLES:
        spec = SPECS[t]
        kept = first_pass(etl.staged(t), spec)
        skip = {"customer_zip_code_prefix", "geolocation_zip_code_prefix"}
        cands = [c for c in cleaning.text_columns(kept) if not c.endswith("_id") and c not in skip]
        if not cands:
            continue
        aggs = [F.count(F.lit(1)).alias("rows")] + [
            F.count(parse_timestamp(c)).alias(f"_p{i}") for i, c in enumerate(cands)
        ]
        stacked = F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.col(f"_p{i}").alias("parsed")) for i, c in enumerate(cands)]
        )
        parts.append(
            kept.agg(*aggs).select(F.lit(t).alias("table_name"), "rows", F.inline(stacked))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name",
        "column_name",
        F.col("rows").cast("long").alias("rows"),
        F.col("parsed").cast("long").alias("parsed"),
        ((F.col("rows") > 0) & (2 * F.col("parsed") >= F.col("rows"))).alias("is_timestamp"),
    )
