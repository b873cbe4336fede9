"""Versioned Parquet tables with atomic append and replace, for the warehouse and registries.

Plain Parquet folders cannot be appended to or replaced atomically, and overwriting a folder
that the same plan reads destroys it. A table here is a log of small JSON manifests, one per
version, each listing the data folders that make up that version. A commit first writes its
data to a fresh folder and then creates the next manifest with an atomic create-by-rename, so
readers see the whole commit or none of it, and two writers cannot both create one version.
A commit may carry an id; committing the same id again is a no-op, which makes a restarted
load skip the tables it already finished.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidyload.session import COMPRESSION, list_names, read_text, write_text_atomic


#: Commits whose ids a manifest names. A restarted run or stream repeats its latest commits only.
KEPT_COMMITS = 1000


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ----------------------------------------------------------------------------- log
    def _log_dir(self, table: str) -> str:
        return f"{self.root}/_log/{table}"

    def versions(self, table: str) -> list[int]:
        names = list_names(self.spark, self._log_dir(table))
        return sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())

    def snapshot(self, table: str, version: int | None = None) -> dict:
        if version is None:
            vs = self.versions(table)
            if not vs:
                raise KeyError(f"table {table} has no committed version in {self.root}")
            version = vs[-1]
        return json.loads(read_text(self.spark, f"{self._log_dir(table)}/{version:010d}.json"))

    def exists(self, table: str) -> bool:
        return bool(self.versions(table))

    def commit_parts(self, table: str) -> dict[str, str]:
        """The data folders of the latest commits that had an id, as the latest manifest lists them."""
        return self.snapshot(table).get("commit_parts", {}) if self.exists(table) else {}

    def committed(self, table: str, commit_id: str) -> bool:
        return commit_id in self.commit_parts(table)

    def facts(self, table: str) -> dict:
        """What the latest commits observed about the table's content, as far as it still holds."""
        return self.snapshot(table).get("facts", {}) if self.exists(table) else {}

    def _commit(
        self,
        table: str,
        path: str,
        operation: str,
        commit_id: str | None = None,
        rows: int | None = None,
        facts: dict | None = None,
    ) -> int:
        """Add a version that holds ``path``, after an append together with all earlier folders."""
        vs = self.versions(table)
        v = (vs[-1] + 1) if vs else 0
        last = self.snapshot(table, vs[-1]) if vs else {}
        commit_parts = last.get("commit_parts", {})
        if operation == "append" and commit_id is not None and commit_id in commit_parts:
            return vs[-1]  # another attempt at the same commit was faster
        if commit_id is not None:
            commit_parts[commit_id] = path
        kept = last.get("parts", []) if operation == "append" else []
        doc = {
            "version": v,
            "operation": operation,
            "commit_id": commit_id,
            "parts": kept + [path],
            "commit_parts": dict(list(commit_parts.items())[-KEPT_COMMITS:]),
            "facts": facts or {},
            "rows": rows,
            "committed_at": datetime.now(timezone.utc).isoformat(),
        }
        if not write_text_atomic(self.spark, f"{self._log_dir(table)}/{v:010d}.json", json.dumps(doc)):
            raise RuntimeError(f"concurrent commit to {table} at version {v}")
        return v

    def _write_part(
        self,
        table: str,
        df: DataFrame,
        observed: dict[str, Column] | None = None,
        finish: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> tuple[str, int, dict]:
        """Write ``finish(df)`` to a fresh folder; returns it, its row count and what was observed of ``df``."""
        path, name = f"{self.root}/{table}/part-{uuid.uuid4().hex}", f"{table}_{uuid.uuid4().hex[:6]}"
        rows, facts = Observation(f"rows_{name}"), Observation(f"facts_{name}")
        if observed:
            df = df.observe(facts, *[value.alias(name) for name, value in observed.items()])
        finish(df).observe(rows, F.count(F.lit(1)).alias("rows")).write.parquet(path, mode="errorifexists", compression=COMPRESSION)
        return path, rows.get["rows"], dict(facts.get) if observed else {}

    def write_uncommitted(self, table: str, df: DataFrame) -> str:
        """Write a data folder for ``table`` without committing it (what a crash mid-commit
        leaves behind). Readers never see it; it exists to exercise recovery."""
        return self._write_part(table, df)[0]

    # ----------------------------------------------------------------------------- API
    def register(self, table: str, path: str) -> int:
        """Make an existing Parquet folder version 0 of ``table`` (read-only, never rewritten)."""
        if self.exists(table):
            return self.versions(table)[-1]
        return self._commit(table, path, "register")

    def switch(self, table: str, path: str, commit_id: str | None = None) -> int:
        """Make a written folder the whole content of ``table``; earlier versions stay readable."""
        return self._commit(table, path, "switch", commit_id)

    def read(self, table: str, version: int | None = None) -> DataFrame:
        parts = self.snapshot(table, version)["parts"]
        return self.spark.read.parquet(*parts)

    def append(
        self, table: str, df: DataFrame, commit_id: str | None = None, observed: dict[str, Column] | None = None
    ) -> int:
        """Add the rows of ``df``; all-or-nothing, and idempotent per ``commit_id``.

        ``observed`` names aggregates (numbers or texts) to work out during the write and to keep as
        the table's ``facts``. One that is null, as without rows, keeps its earlier value. Any later
        write that does not observe the same fact ends it.
        """
        if commit_id is not None and self.exists(table) and self.committed(table, commit_id):
            return self.versions(table)[-1]
        path, rows, found = self._write_part(table, df, observed)
        before = self.facts(table) if observed else {}
        facts = {name: before.get(name) if value is None else value for name, value in found.items()}
        return self._commit(table, path, "append", commit_id, rows, facts)

    def replace(
        self,
        table: str,
        df: DataFrame,
        commit_id: str | None = None,
        observed: dict[str, Column] | None = None,
        finish: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> int:
        """Replace the whole content with ``df``, which may read the current version.

        The new rows are written to a fresh folder before the switch, so reading the table
        while replacing it is safe. With ``finish`` the table holds ``finish(df)``, while ``observed``
        still describes ``df``, rows that ``finish`` drops included.
        """
        if commit_id is not None and self.exists(table) and self.committed(table, commit_id):
            return self.versions(table)[-1]
        path, rows, found = self._write_part(table, df, observed, finish)
        return self._commit(table, path, "replace", commit_id, rows, found)

    def compact(self, table: str, partitions: int | None = None, commit_id: str | None = None) -> int:
        """Rewrite the current version as one folder (optionally ``partitions`` files).

        Daily appends add one folder each; compacting keeps reads from listing years of
        folders. The content is unchanged and older versions stay readable.
        """
        current = self.read(table)
        if partitions is not None:
            current = current.repartition(partitions)
        return self.replace(table, current, commit_id=commit_id)
