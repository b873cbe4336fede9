"""The daily job: stage the sources, transform them and load new rows into the warehouse.

``DailyEtl`` holds one run. Every intermediate result that several steps reuse (staged tables,
key maps, prepared rows) is written once to the run's workspace and read back, which cuts
the lineage and keeps each later plan short. Two key modes exist:

* per run: surrogate keys are ranks of first appearance in today's sources, from 0;
* registry: keys come from a stored registry; new keys are numbered after the entity's
  largest id and appended to the registry before any table that uses them is written, so ids
  never change between runs.

Warehouse tables live in a ``TableStore``; appends carry a commit id derived from the run id,
so a restarted run skips tables it already loaded and never appends twice.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidyload.operators.cleaning import clean_by_votes, drop_columns, drop_incomplete, text_columns, vote_counts, votes_from
from tidyload.operators.dedup import dedup_rows
from tidyload.operators.incremental import mark_replaced, new_rows, with_identity
from tidyload.operators.integrity import drop_orphans
from tidyload.operators.keys import build_key_map, extend_key_map
from tidyload.plans.spec import ENTITY_SOURCES, LOAD_ORDER, SOURCE_TABLES, SPECS, declared_schema
from tidyload.plans.transform import prepare_table, shorten_incomplete
from tidyload.session import COMPRESSION, list_names
from tidyload.sources.csv import read_csv_declared
from tidyload.sources.json_doc import read_json_document
from tidyload.sources.ordered import ORD, data_columns, read_parquet_ordered
from tidyload.sources.staging import StageResult, read_staged, stage_table, staged_view
from tidyload.sources.table_store import TableStore

REGISTRY = "key_registry"


@dataclass(frozen=True)
class Source:
    """Where a source is delivered and how: ``parquet``, ``csv`` (with headers) or ``json``."""

    path: str | list[str]
    format: str = "parquet"
    multiline: bool = False
    shape: str | None = None


def run_concurrently(fn: Callable, items: Iterable, workers: int = 8) -> list:
    """Run ``fn`` over ``items`` from several threads, so independent Spark jobs overlap.

    Each table's job is small next to the cluster; submitting them together keeps the
    cluster busy instead of paying per-job scheduling latency one table at a time.
    """
    items = list(items)
    if len(items) <= 1:
        return [fn(i) for i in items]
    with ThreadPoolExecutor(max_workers=min(workers, len(items))) as pool:
        return list(pool.map(fn, items))


def parquet_sources(folder: str, tables: Iterable[str] = SOURCE_TABLES) -> dict[str, str]:
    """Source paths for tables exported as ``<folder>/<table>.parquet``."""
    return {t: f"{folder.rstrip('/')}/{t}.parquet" for t in tables}


def delivered_sources(spark: SparkSession, folder: str) -> dict[str, Source]:
    """The sources as they were delivered: each table's Parquet, CSV or JSON entry in ``folder``.

    Entries are named after the table, as ``src_orders.csv``; CSV fields may hold line breaks.
    """
    found = {}
    for name in list_names(spark, folder):
        table, _, kind = name.partition(".")
        if table in SPECS and kind in ("parquet", "csv", "json"):
            if table in found:
                raise ValueError(f"{folder} holds {table} in two formats")
            found[table] = Source(f"{folder.rstrip('/')}/{name}", kind, multiline=kind == "csv")
    missing = set(SPECS) - set(found)
    if missing:
        raise FileNotFoundError(f"{folder} lacks {', '.join(sorted(missing))}")
    return found


def take_over_warehouse(warehouse: TableStore, folder: str, tables: Iterable[str] = SOURCE_TABLES) -> None:
    """Start the warehouse tables that ``folder`` holds as exports (``dw_orders.parquet``) from these."""
    held = set(list_names(warehouse.spark, folder))
    for spec in (SPECS[t] for t in tables):
        if f"{spec.export}.parquet" in held:
            warehouse.register(spec.target, f"{folder.rstrip('/')}/{spec.export}.parquet")


class DailyEtl:
    """One run of the daily job over a set of source paths, in its own workspace folder.

    ``registry`` (a ``TableStore`` holding ``key_registry``) switches surrogate keys from
    per-run ranks to stored, stable ids; ``warehouse`` is the ``TableStore`` that loads write
    to. ``run_id`` names the run's commits: a restarted run with the same id skips what the
    first attempt committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        sources: Mapping[str, str | Source],
        workspace: str,
        registry: TableStore | None = None,
        warehouse: TableStore | None = None,
        run_id: str | None = None,
        run_time: datetime | None = None,
        staging: str = "write",
        staged_tables: TableStore | None = None,
    ):
        self.spark = spark
        self.sources = dict(sources)
        self.workspace = workspace.rstrip("/")
        self.registry = registry
        self.warehouse = warehouse
        self.run_id = run_id or uuid.uuid4().hex
        self.run_time = run_time or datetime.now().replace(microsecond=0)
        if staging not in ("write", "view"):
            raise ValueError("staging must be 'write' or 'view'")
        # "write" lands staging tables once and reads them back (what the daily transform
        # does); "view" applies the same staging expressions inside each plan, so a report
        # that reads two columns scans two columns of the source and writes nothing.
        self.staging = staging
        # Names each table's latest staged copy, for readers outside this run.
        self.staged_tables = staged_tables
        self.stage_results: dict[str, StageResult] = {}
        self._maps: dict[str, DataFrame] = {}
        self._transformed: dict[str, DataFrame] = {}
        self._lock = threading.RLock()
        self._table_locks: dict[str, threading.Lock] = {}

    def _once(self, key: str) -> threading.Lock:
        with self._lock:
            return self._table_locks.setdefault(key, threading.Lock())

    def run_time_literal(self) -> F.Column:
        """The run's wall-clock time as ``timestamp_ntz``, independent of any time zone."""
        return F.lit(self.run_time.isoformat(sep=" ")).cast("timestamp_ntz")

    # ------------------------------------------------------------------------- staging
    def staging_path(self, table: str) -> str:
        return f"{self.workspace}/staging/{table}"

    def stage(self, tables: Iterable[str] | None = None) -> list[StageResult]:
        """Land each source in staging (tokens nulled, ``_ord`` recorded), replacing it."""

        def one(t: str) -> StageResult:
            res = stage_table(self.read_source(t, keep_position=True), self.staging_path(t), t)
            if self.staged_tables is not None:
                self.staged_tables.switch(t, self.staging_path(t))
            self.stage_results[t] = res
            return res

        if self.staging == "view":
            return []
        return run_concurrently(one, list(self.sources if tables is None else tables))

    def read_source(self, table: str, keep_position: bool = False) -> DataFrame:
        """A source in whatever format it is delivered, with its declared types and ``_ord``."""
        source = self.sources[table]
        if isinstance(source, str):
            source = Source(source)
        if source.format == "parquet":
            return read_parquet_ordered(self.spark, source.path, keep_position=keep_position)
        if source.format == "csv":
            return read_csv_declared(self.spark, source.path, declared_schema(table), multiline=source.multiline)
        if source.format == "json":
            return read_json_document(self.spark, source.path, declared_schema(table), source.shape)
        raise ValueError(f"unknown format {source.format!r} of source {table}")

    def staged(self, table: str) -> DataFrame:
        if self.staging == "view":
            return staged_view(self.read_source(table))
        with self._once(f"stage/{table}"):
            if table not in self.stage_results:
                self.stage([table])
        return read_staged(self.spark, self.staging_path(table))

    # ------------------------------------------------------------------------- keys
    def key_map(self, entity: str) -> DataFrame:
        """natural_key -> surrogate_id of one entity, written once and read back."""
        with self._once(f"map/{entity}"):
            return self._key_map(entity)

    def _key_map(self, entity: str) -> DataFrame:
        if entity not in self._maps:
            if self.registry is None:
                source, column = ENTITY_SOURCES[entity]
                path = f"{self.workspace}/keys/{entity}"
                numbered = build_key_map(self.staged(source), column).select("natural_key", "surrogate_id")
                numbered.write.mode("overwrite").parquet(path, compression=COMPRESSION)
                self._maps[entity] = self.spark.read.parquet(path)
            else:
                self.extend_registry([entity])
                reg = self.registry.read(REGISTRY)
                self._maps[entity] = reg.where(F.col("entity") == entity).select(
                    "natural_key", "surrogate_id"
                )
        return self._maps[entity]

    def today_keys(self, entity: str) -> DataFrame:
        """The entity's key in every row of its source today, with the row's position."""
        source, column = ENTITY_SOURCES[entity]
        return self.staged(source).select(
            F.lit(entity).alias("entity"), F.col(column).alias("natural_key"), F.col(ORD).alias("_first")
        )

    def extend_registry(self, entities: Iterable[str]) -> None:
        """Append today's new keys of the entities to the registry in one commit.

        Each entity is extended once per run: an entity whose keys a commit of this run
        already holds is skipped, so a restarted run hands out the same ids.
        """
        with self._lock:
            done = set()
            for cid in self.registry.commit_parts(REGISTRY):
                if cid.startswith(f"{self.run_id}/registry/"):
                    done.update(cid.rsplit("/", 1)[1].split("+"))
            todo = sorted(set(entities) - done)
            if not todo:
                return
            current = self.registry.read(REGISTRY)
            reg_type = dict(current.dtypes).get("first_seen", "timestamp_ntz")
            today = self.today_keys(todo[0])
            for entity in todo[1:]:
                today = today.unionByName(self.today_keys(entity))
            # One plan for all entities: the windows and joins are partitioned by entity.
            extended = extend_key_map(current.where(F.col("entity").isin(*todo)), today)
            new = extended.where("is_new").select(
                "entity",
                "natural_key",
                "surrogate_id",
                self.run_time_literal().cast(reg_type).alias("first_seen"),
            )
            self.registry.append(REGISTRY, new, commit_id=f"{self.run_id}/registry/{'+'.join(todo)}")

    # ------------------------------------------------------------------------- transform
    def transformed(self, table: str) -> DataFrame:
        """The cleaned table (with ``_ord``); its rows are prepared and written once per run."""
        with self._once(f"transform/{table}"):
            return self._transform(table)

    def _transform(self, table: str) -> DataFrame:
        if table not in self._transformed:
            rows = self._cleaned(table, complete=True)
            if SPECS[table].dedup_key is None:
                path = f"{self.workspace}/transformed/{table}"
                dedup_rows(rows).write.mode("overwrite").parquet(path, compression=COMPRESSION)
                rows = self.spark.read.parquet(path)
            self._transformed[table] = rows
        return self._transformed[table]

    def cleaned(self, table: str) -> DataFrame:
        """The cleaned table before incomplete rows are dropped (with ``_ord``)."""
        return self._cleaned(table, complete=False)

    def _cleaned(self, table: str, complete: bool) -> DataFrame:
        """The cleaned table, with all of its rows or only the ``complete`` ones.

        The prepared rows are written once, which also counts the timestamp votes, and read back, so
        a lost executor costs only the tasks it was running. Texts are cleaned as they are read, which
        needs no second copy of the table. Incomplete rows take part in the vote, whether they are written or not.
        """
        spec, staged = SPECS[table], self.staged(table)
        maps = {e: self.key_map(e) for e in set(spec.entity_columns.values())}
        prepared = prepare_table(shorten_incomplete(staged, spec) if complete else staged, spec, maps)
        candidates, path = text_columns(prepared), f"{self.workspace}/{'complete' if complete else 'prepared'}/{table}"
        observed = Observation(f"votes_{table}_{uuid.uuid4().hex[:6]}")
        rows = prepared.observe(observed, *vote_counts(candidates))
        (drop_incomplete(rows) if complete else rows).write.mode("overwrite").parquet(path, compression=COMPRESSION)
        votes = votes_from(observed.get, candidates)
        cleaned = clean_by_votes(self.spark.read.schema(prepared.schema).parquet(path), votes)
        # Of complete rows, only texts that are no timestamps can still become null.
        return drop_incomplete(cleaned, [c for c, v in votes.items() if v.is_timestamp]) if complete else cleaned

    def cascaded(self, table: str) -> DataFrame:
        """The cleaned table without rows whose parent (or grandparent) was dropped.

        Children are checked against their parents' cascaded tables, so an order line of an
        order whose customer was dropped goes too. Parents come before children in the
        specs, so the recursion ends.
        """
        out = self.transformed(table)
        links = [(c, self.cascaded(p), SPECS[p].surrogate[0] if SPECS[p].surrogate else pc)
                 for c, p, pc in SPECS[table].parents]
        return drop_orphans(out, links) if links else out

    def transform_all(self) -> dict[str, DataFrame]:
        """Clean all eight tables: stage them, build every key map, then transform them.

        Each step's tables are independent of each other, so their jobs run concurrently.
        """
        self.stage([t for t in SOURCE_TABLES if t not in self.stage_results])
        if self.registry is not None:
            self.extend_registry(ENTITY_SOURCES)
        run_concurrently(self.key_map, list(ENTITY_SOURCES))
        run_concurrently(self.transformed, list(SOURCE_TABLES))
        return {t: self.transformed(t) for t in SOURCE_TABLES}

    # ------------------------------------------------------------------------- load
    def todays_rows(self, table: str) -> DataFrame:
        """Today's cleaned rows in the form the warehouse takes them."""
        spec = SPECS[table]
        if self.registry is not None:
            self.extend_registry(set(spec.entity_columns.values()))
        today = self.transformed(table)
        return drop_columns(today, spec.drop_on_load) if spec.drop_on_load else today

    def rows_to_load(self, table: str) -> DataFrame:
        """Today's cleaned rows whose load key the warehouse table does not hold yet."""
        spec, today = SPECS[table], self.todays_rows(table)
        if not self.warehouse.exists(spec.target):
            return today
        return new_rows(today, self.warehouse.read(spec.target), list(spec.load_key))

    def _as_stored(self, table: str, rows: DataFrame) -> DataFrame:
        """``rows`` with identity numbers, the load time and the types of the warehouse table."""
        spec, current = SPECS[table], None
        if self.warehouse.exists(spec.target):
            current = self.warehouse.read(spec.target)
        if spec.identity:
            largest = current.agg(F.max(spec.identity)).first()[0] if current is not None else None
            rows = with_identity(rows, ORD, spec.identity, (largest or 0) + 1)
        rows = rows.withColumn("loaded_at", self.run_time_literal())
        if current is None:
            return without_internal(rows)
        return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in current.schema])

    def load(self, table: str, mode: str = "insert") -> DataFrame:
        """Load one table; returns the rows written today (without loaded_at).

        ``insert`` appends rows whose load key the warehouse lacks and never touches held
        rows. ``upsert`` replaces the warehouse rows that share today's replace keys by today's
        rows and inserts the rest; see ``upsert``.
        """
        target = SPECS[table].target
        if mode == "upsert":
            self.upsert(table)
            return without_internal(self.todays_rows(table))
        if mode != "insert":
            raise ValueError("mode must be 'insert' or 'upsert'")
        commit = f"{self.run_id}/load/{target}"
        if not (self.warehouse.exists(target) and self.warehouse.committed(target, commit)):
            self.warehouse.append(target, self._as_stored(table, self.rows_to_load(table)), commit_id=commit)
        return self._appended(target, commit)

    def upsert(self, table: str) -> dict[str, int]:
        """Replace the warehouse rows that share a replace key with today's rows by those, all at once.

        Order lines and payments are replaced by order, so lines that an order no longer has go too.
        Returns how many rows were ``deleted``, ``inserted`` and ``kept``, counted while the new
        version is written; a restarted run finds the counts of its first attempt.
        """
        spec = SPECS[table]
        commit = f"{self.run_id}/upsert/{spec.target}"
        if not self.warehouse.exists(spec.target):
            self.warehouse.append(spec.target, self._as_stored(table, self.todays_rows(table)).limit(0))
        if not self.warehouse.committed(spec.target, commit):
            today = self._as_stored(table, self.todays_rows(table))
            marked = mark_replaced(self.warehouse.read(spec.target), today, list(spec.replaced_by))
            counts = {c: F.count_if(F.col("_change") == c) for c in ("deleted", "inserted", "kept")}
            self.warehouse.replace(
                spec.target, marked, commit, counts, lambda rows: rows.where("_change <> 'deleted'").drop("_change")
            )
        return self.warehouse.facts(spec.target)

    def _appended(self, target: str, commit: str) -> DataFrame:
        return self.spark.read.parquet(self.warehouse.commit_parts(target)[commit]).drop("loaded_at")

    def load_all(self, tables: Iterable[str] = LOAD_ORDER) -> dict[str, DataFrame]:
        """Load every table, parents first; see ``parents_first``."""
        return self.parents_first(self.load, tables)

    def parents_first(self, step: Callable, tables: Iterable[str] = LOAD_ORDER) -> dict:
        """The result of ``step`` for every table, parents first.

        Tables are handled in waves: a table waits until every parent it names is done, and the
        tables of one wave (independent of each other) run concurrently.
        """
        order = list(tables)
        todo = list(order)
        done: dict = {}
        while todo:
            ready = [
                t for t in todo
                if all(p in done or p not in todo for _, p, _ in SPECS[t].parents)
            ]
            for t, out in zip(ready, run_concurrently(step, ready)):
                done[t] = out
            todo = [t for t in todo if t not in done]
        return {t: done[t] for t in order}

    def run(self) -> dict[str, DataFrame]:
        """Stage, transform and load: the whole daily job."""
        self.transform_all()
        return self.load_all()


def without_internal(df: DataFrame) -> DataFrame:
    return df.select(*data_columns(df))
