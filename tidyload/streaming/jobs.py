"""Streaming jobs over arriving order lines.

All of them read a landing folder through ``arrival_stream`` and run until the folder is
drained (``trigger(availableNow=True)``), checkpointing under ``workspace``. Results are read
back from their sinks once the query has stopped.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidyload.functions.text import normalize_text
from tidyload.functions.timestamps import parse_timestamp
from tidyload.operators.cleaning import clean_table, drop_incomplete
from tidyload.operators.dedup import dedup_first
from tidyload.operators.incremental import new_rows
from tidyload.operators.keys import apply_key_map, extend_key_map, first_appearance
from tidyload.plans.etl import REGISTRY
from tidyload.plans.spec import ORDER_TIMESTAMPS, SPECS
from tidyload.sources.ordered import ORD
from tidyload.sources.table_store import TableStore
from tidyload.streaming.feeds import arrival_stream, csv_arrival_stream, drain

ARRIVAL = ["ingest_ts", ORD]


def _batch_commit(batch_id: int) -> str:
    return f"batch-{batch_id:010d}"


def in_order(df: DataFrame, order: Sequence[str], folder: str) -> DataFrame:
    """``df`` sorted and written below ``folder``, read back with ``_part`` and ``_row``.

    Parts follow each other in the order, and rows are numbered from 0 within their part. Sorting
    deals rows out by sampled ranges of all ``order`` columns, so a bulk delivery with a single
    timestamp is spread over many parts if a further column tells its rows apart.
    """
    path = f"{folder}/{uuid.uuid4().hex}"
    df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()).write.parquet(path)
    placed = df.sparkSession.read.parquet(path)
    return placed.select(
        *df.columns, F.shiftright("_place", 33).alias("_part"), F.col("_place").bitwiseAND((1 << 33) - 1).alias("_row")
    )


def over_earlier_parts(aggregate: Column) -> Column:
    """``aggregate`` over the parts before each one, in a table of one row for each part."""
    return aggregate.over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))


# ============================================================================ first arrival
def first_line_per_key(stream: DataFrame, columns: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """The earliest line of each key, with the times of the first and the latest micro-batch that had it."""
    line = F.struct(*ARRIVAL, *[c for c in columns if c not in ARRIVAL])
    return (
        stream.select(F.struct(*keys).alias("_key"), line.alias("_line"), F.current_timestamp().alias("_batch"))
        .groupBy("_key")
        .agg(F.min("_line").alias("_line"), F.min("_batch").alias("_first"), F.max("_batch").alias("_latest"))
    )


def first_lines(batch: DataFrame) -> DataFrame:
    """The lines whose keys are new in this micro-batch of ``first_line_per_key``."""
    return batch.where(F.col("_first") == F.col("_latest")).select("_line.*")


def first_arrival_stream(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    workspace: str,
    key: str = "order_id",
    files_per_trigger: int = 128,
    stop_after_batches: int | None = None,
) -> DataFrame:
    """Pass on only the first-arriving line of each key, appending to a table.

    A running aggregate keeps each key's earliest line and the times of the first and the latest
    micro-batch that had the key. Where both are equal the key is new, and its line is appended, in
    one commit a batch. Spark fixes a batch's time before it runs, so a batch that is repeated after
    a restart appends the same lines, once.
    """
    store, table = TableStore(spark, f"{workspace}/tables"), "first_arrival"
    columns = [f.name for f in schema]
    firsts = first_line_per_key(arrival_stream(spark, landing, schema, files_per_trigger), columns, [key])

    def append_new(batch: DataFrame, batch_id: int) -> None:
        store.append(table, first_lines(batch).select(*columns), _batch_commit(batch_id))

    drain(
        lambda: firsts.writeStream.outputMode("update")
        .foreachBatch(append_new)
        .option("checkpointLocation", f"{workspace}/_checkpoints/first_arrival")
        .trigger(availableNow=True)
        .start(),
        stop_after_batches,
    )
    return store.read(table) if store.exists(table) else spark.createDataFrame([], schema)


# ============================================================================ latest version
def latest_version_stream(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    workspace: str,
    keys: Sequence[str],
    table: str,
    transform=None,
    files_per_trigger: int = 128,
    compact_after: int = 16,
) -> DataFrame:
    """Merge every micro-batch into ``table`` so it holds the newest line of each key.

    Newest means the largest (ingest_ts, ``_ord``). The table is merge-on-read: each batch
    appends its own newest line per key as one commit (named by the batch id, so a replayed
    batch is skipped), and readers take the newest line per key over all commits
    (``read_newest``). A run that leaves more than ``compact_after`` commits ends by rewriting
    them as one.
    """
    store = TableStore(spark, f"{workspace}/tables")
    keys = list(keys)

    def merge(batch: DataFrame, batch_id: int) -> None:
        commit = _batch_commit(batch_id)
        if store.exists(table) and store.committed(table, commit):
            return
        rows = transform(batch) if transform is not None else batch
        store.append(table, dedup_first(rows, keys, ARRIVAL, latest=True), commit_id=commit)

    ck = f"{workspace}/_checkpoints/{table}"
    stream = arrival_stream(spark, landing, schema, files_per_trigger)
    drain(
        lambda: stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", ck)
        .trigger(availableNow=True)
        .start()
    )
    if len(store.snapshot(table)["parts"]) > compact_after:
        store.replace(table, read_newest(store, table, keys))
    return read_newest(store, table, keys)


def read_newest(store: TableStore, table: str, keys: Sequence[str]) -> DataFrame:
    """The merged view of a merge-on-read table: the newest row of each key."""
    return dedup_first(store.read(table), list(keys), ARRIVAL, latest=True)


def latest_order_status(batch: DataFrame) -> DataFrame:
    return batch.select(
        "order_id", "customer_id", normalize_text("order_status").alias("order_status"), "ingest_ts", ORD
    )


# ============================================================================ late rows
def newest_event_before(rows: DataFrame, folder: str) -> DataFrame:
    """Per distinct ``ingest_ts``: ``_seen``, the largest ``_event`` of rows with a smaller one."""
    arrivals = rows.where(F.col("ingest_ts").isNotNull()).groupBy("ingest_ts").agg(F.max("_event").alias("_event"))
    placed = in_order(arrivals, ["ingest_ts"], folder)
    newest = placed.groupBy("_part").agg(F.max("_event").alias("_newest"))
    before = newest.select("_part", over_earlier_parts(F.max("_newest")).alias("_before"))
    earlier_rows = Window.partitionBy("_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each part of the sorted arrivals: never more than there are shuffle partitions.
    return placed.join(F.broadcast(before), "_part").select(
        "ingest_ts", F.greatest("_before", F.max("_event").over(earlier_rows)).alias("_seen")
    )


def late_row_quarantine_stream(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    workspace: str,
    delay_hours: int = 72,
    files_per_trigger: int = 128,
) -> tuple[DataFrame, DataFrame]:
    """Route lines whose event time is behind the watermark, or missing, to a quarantine.

    A line's watermark is the largest event time among lines with a strictly smaller ``ingest_ts``,
    minus ``delay_hours``. Each batch is written once, with the reason for its late lines. That write
    also observes the newest ``ingest_ts``, the largest event time at it and the largest one before
    it, so lines of one ``ingest_ts`` are judged alike however they fall into batches. Returns
    (main, quarantine).
    """
    store, table = TableStore(spark, f"{workspace}/tables"), "routed"
    cols = [f.name for f in schema]

    def route(batch: DataFrame, batch_id: int) -> None:
        commit = _batch_commit(batch_id)
        if store.committed(table, commit):
            return
        # Wall-clock texts back into Spark: no time zone can shift them.
        known = store.facts(table)
        newest, at_newest, before_newest = (
            F.lit(known.get(name)).cast("timestamp_ntz") for name in ("newest_arrival", "event_at_newest", "event_before_newest")
        )
        rows = batch.withColumn("_event", parse_timestamp("order_purchase_timestamp"))
        earlier_batches = F.greatest(before_newest, F.when(F.col("ingest_ts") > newest, at_newest))
        placed = rows.join(newest_event_before(rows, f"{workspace}/arrivals"), "ingest_ts", "left")
        seen = placed.withColumn("_seen", F.greatest("_seen", earlier_batches))
        mark = F.col("_seen") - F.expr(f"INTERVAL {int(delay_hours)} HOURS")
        reason = F.when(F.col("_event").isNull(), "no_event_time").when(F.col("_event") < mark, "late")

        def at_last(value: str, known_value: Column) -> Column:
            """``value`` of the newest arrival, the largest where several have it."""
            pairs = [F.struct(F.col("ingest_ts").alias("at"), F.col(value).alias("value"))]
            pairs.append(F.struct(newest.alias("at"), known_value.alias("value")))
            return F.max(F.greatest(*pairs))["value"].cast("string")

        facts = {
            "newest_arrival": F.max(F.greatest("ingest_ts", newest)).cast("string"),
            "event_at_newest": at_last("_event", at_newest),
            "event_before_newest": at_last("_seen", before_newest),
        }
        store.append(table, seen.select(*cols, "_event", "_seen", reason.alias("reason")), commit, observed=facts)

    stream = arrival_stream(spark, landing, schema, files_per_trigger)
    drain(
        lambda: stream.writeStream.foreachBatch(route)
        .option("checkpointLocation", f"{workspace}/_checkpoints/late")
        .trigger(availableNow=True)
        .start()
    )
    routed = store.read(table)
    return routed.where("reason IS NULL").select(*cols), routed.where("reason IS NOT NULL").select(*cols, "reason")


# ============================================================================ null profile
def null_profile_stream(
    spark: SparkSession, landing: str, schema: StructType, workspace: str, files_per_trigger: int = 128
) -> DataFrame:
    """Running row and null counts per column; the state is one row of counters."""
    store = TableStore(spark, f"{workspace}/tables")
    cols = [f.name for f in schema if not f.name.startswith("_")]
    stream = arrival_stream(spark, landing, schema, files_per_trigger)
    counts = stream.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)]
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        stacked = F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").cast("long").alias("null_count"))
                for i, c in enumerate(cols)
            ]
        )
        profile = batch.select(F.col("_rows").cast("long").alias("rows"), F.inline(stacked)).select(
            "column_name", "rows", "null_count"
        )
        store.replace("null_profile", profile, _batch_commit(batch_id))

    ck = f"{workspace}/_checkpoints/null_profile"
    drain(
        lambda: counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", ck)
        .trigger(availableNow=True)
        .start()
    )
    return store.read("null_profile")


# ============================================================================ key assignment
def at_first_start(spark: SparkSession, workspace: str, name: str, rows: Callable[[], DataFrame]) -> DataFrame:
    """``rows()`` as they were when the stream first started; restarts read what was written then."""
    store = TableStore(spark, f"{workspace}/first_start")
    if not store.exists(name):
        store.replace(name, rows())
    return store.read(name)


def assign_new_keys(registry: TableStore, lines: DataFrame, entity: str, key: str, commit: str, folder: str) -> None:
    """Register the keys of ``lines`` that the registry lacks, numbered by arrival after its largest id.

    Arrival is ``ingest_ts``, then ``_ord``. The commit is skipped if it was made before, so a repeated
    batch finds the ids it gave. The largest id is kept with each commit, and the registry's key column
    is matched against the lines without being shuffled while these are few.
    """
    if registry.committed(REGISTRY, commit):
        return
    top_fact = f"largest_{entity}_id"
    reg = registry.read(REGISTRY).where(F.col("entity") == entity)
    top = registry.facts(REGISTRY).get(top_fact)
    if top is None:
        top = reg.agg(F.max("surrogate_id")).first()[0]
    start = 0 if top is None else top + 1
    arrivals = lines.where(F.col(key).isNotNull()).select(F.col(key).alias("natural_key"), *ARRIVAL)
    known = reg.select("natural_key").join(arrivals.select("natural_key"), "natural_key", "left_semi")
    new = dedup_first(arrivals, ["natural_key"], ARRIVAL).join(known, "natural_key", "left_anti")
    placed = in_order(new, ARRIVAL, folder)
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row for each part of the sorted keys: never more than there are shuffle partitions.
    offsets = F.broadcast(sizes.select("_part", F.coalesce(over_earlier_parts(F.sum("_n")), F.lit(0)).alias("_offset")))
    first_seen_type = dict(reg.dtypes).get("first_seen", "timestamp_ntz")
    numbered = placed.join(offsets, "_part").select(
        F.lit(entity).alias("entity"),
        "natural_key",
        (F.lit(start) + F.col("_offset") + F.col("_row")).cast("long").alias("surrogate_id"),
        F.col("ingest_ts").cast(first_seen_type).alias("first_seen"),
    )
    registry.append(REGISTRY, numbered, commit, observed={top_fact: F.max("surrogate_id")})


def key_assignment_stream(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    workspace: str,
    registry: TableStore,
    entity: str = "order",
    key: str = "order_id",
    files_per_trigger: int = 128,
) -> DataFrame:
    """Give each new key, at its first arrival, the entity's next surrogate id; see ``assign_new_keys``.

    Returns the keys registered since the stream first started.
    """

    def ids() -> DataFrame:
        return registry.read(REGISTRY).where(F.col("entity") == entity)

    largest = at_first_start(spark, workspace, f"largest_{entity}_id", lambda: ids().agg(F.max("surrogate_id").alias("id")))
    stream = arrival_stream(spark, landing, schema, files_per_trigger)
    drain(
        lambda: stream.writeStream.foreachBatch(
            lambda batch, batch_id: assign_new_keys(
                registry, batch, entity, key, f"stream-{entity}-{_batch_commit(batch_id)}", f"{workspace}/new_keys"
            )
        )
        .option("checkpointLocation", f"{workspace}/_checkpoints/keys_{entity}")
        .trigger(availableNow=True)
        .start()
    )
    before = largest.first()["id"]
    return ids().where(F.col("surrogate_id") > (-1 if before is None else before)).select("natural_key", "surrogate_id")


def ids_of_source(registry: TableStore, rows: DataFrame, entity: str, key: str, workspace: str) -> DataFrame:
    """natural_key, surrogate_id of all keys of a source known whole (staged, with ``_ord``).

    New keys are registered when the stream first starts; restarts read what was found then.
    """

    def ids() -> DataFrame:
        today = first_appearance(rows, key).withColumn("entity", F.lit(entity))
        new = extend_key_map(registry.read(REGISTRY), today, entity).where("is_new")
        first_seen = F.current_timestamp().cast(dict(registry.read(REGISTRY).dtypes)["first_seen"]).alias("first_seen")
        entries = new.select("entity", "natural_key", "surrogate_id", first_seen)
        registry.append(REGISTRY, entries, f"stream-{entity}s-{workspace}")
        known = registry.read(REGISTRY).where(F.col("entity") == entity).select("natural_key", "surrogate_id")
        return known.join(today, "natural_key", "left_semi")

    return at_first_start(registry.spark, workspace, f"{entity}_ids", ids)


def rows_since_first_start(warehouse: TableStore, table: str, workspace: str) -> Callable[[], DataFrame]:
    """A reader of the rows appended to ``table`` since the stream first started."""
    spark = warehouse.spark
    first = at_first_start(
        spark, workspace, f"version_{table}", lambda: spark.createDataFrame([(warehouse.versions(table)[-1],)], "version int")
    )

    def read() -> DataFrame:
        before = set(warehouse.snapshot(table, first.first()["version"])["parts"])
        added = [part for part in warehouse.snapshot(table)["parts"] if part not in before]
        return spark.read.schema(warehouse.read(table).schema).parquet(*added) if added else warehouse.read(table).limit(0)

    return read


# ============================================================================ order loads
def load_orders_stream(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    workspace: str,
    registry: TableStore,
    warehouse: TableStore,
    customers: DataFrame,
    files_per_trigger: int = 128,
    stop_after_batches: int | None = None,
) -> DataFrame:
    """Append arriving orders to the warehouse, cleaned and with stable ids; returns the appended rows.

    Only the first arriving line of each (order, customer) counts, even if it is dropped for a missing
    value or a customer that ``customers`` (staged, with ``_ord``) lacks. Orders that the warehouse
    held before the stream first started are skipped. Spark's state tells which lines are first, as in
    ``first_arrival_stream``. A batch then makes two commits named after it: first its new order ids,
    then its rows. Whichever a stopped run has made is found again, so restarts and batch sizes change
    nothing.
    """
    table, columns = SPECS["src_orders"].target, [f.name for f in schema]

    known_customers = ids_of_source(registry, customers, "customer", "customer_id", workspace)
    held = at_first_start(spark, workspace, "held_orders", lambda: warehouse.read(table).select("order_id"))
    appended = rows_since_first_start(warehouse, table, workspace)

    def load(batch: DataFrame, batch_id: int) -> None:
        commit = f"stream-{_batch_commit(batch_id)}"
        if warehouse.committed(table, commit):
            return
        path = f"{workspace}/arrived/{uuid.uuid4().hex}"
        first_lines(batch).select(*columns).write.parquet(path)
        lines = spark.read.schema(schema).parquet(path)
        assign_new_keys(registry, lines, "order", "order_id", f"stream-order-{_batch_commit(batch_id)}", f"{workspace}/new_keys")
        order_ids = registry.read(REGISTRY).where("entity = 'order'")
        cleaned = clean_table(lines, ORDER_TIMESTAMPS, skip=("order_id", "customer_id"))
        rows = apply_key_map(apply_key_map(cleaned, "customer_id", known_customers), "order_id", order_ids)
        new = new_rows(drop_incomplete(rows), held, ["order_id"]).withColumn("loaded_at", F.current_timestamp())
        stored = warehouse.read(table).schema
        warehouse.append(table, new.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in stored]), commit)

    firsts = first_line_per_key(arrival_stream(spark, landing, schema, files_per_trigger), columns, ["order_id", "customer_id"])
    drain(
        lambda: firsts.writeStream.outputMode("update")
        .foreachBatch(load)
        .option("checkpointLocation", f"{workspace}/_checkpoints/load_orders")
        .trigger(availableNow=True)
        .start(),
        stop_after_batches,
    )
    return appended()


# ============================================================================ file staging
def stage_new_files_stream(
    spark: SparkSession, landing: str, schema: StructType, workspace: str, table: str, files_per_trigger: int = 128
) -> DataFrame:
    """Stage each newly landed CSV file once, with the declared schema, into a Parquet table."""
    sink, ck = f"{workspace}/staging/{table}", f"{workspace}/_checkpoints/stage_{table}"
    stream = csv_arrival_stream(spark, landing, schema, files_per_trigger)
    drain(
        lambda: stream.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", ck)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    return spark.read.schema(schema).parquet(sink)
