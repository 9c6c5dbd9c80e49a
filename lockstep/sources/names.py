"""Synced tables by name: a folder of versioned tables whose newest versions are views of the session."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import SparkSession

from lockstep.operators.sync import SyncResult, run_hard_sync
from lockstep.sources.tables import VersionedTable


class UnknownTableError(LookupError):
    """No table of that name in the folder."""


class NamedTables:
    """The versioned tables directly under ``folder``, each known by its folder's name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def at(self, name: str) -> VersionedTable:
        """Where the table of that name lies, whether it exists or not."""
        if not name.replace("_", "").isalnum():
            raise ValueError(f"not a table name: {name!r}")
        return VersionedTable(self.spark, f"{self.folder}/{name}")

    def table(self, name: str) -> VersionedTable:
        """The existing table of that name."""
        table = self.at(name)
        if not table.exists():
            raise UnknownTableError(f"no table {name!r} in {self.folder}")
        return table

    def show(self, *names: str) -> None:
        """Let SQL and ``spark.table`` find the newest version of each table under its name."""
        for name in names:
            self.table(name).read().createOrReplaceTempView(name)

    def hard_sync(self, source: str, target: str, keys: str | Sequence[str], run_ts: _dt.datetime | None = None) -> SyncResult:
        """Hard-sync table ``source`` into ``target``; removed rows go to ``<target>_deleted_rows``. All three names then show the newest versions.

        An unknown name raises before anything is written. The archive is created when first needed.
        """
        rows, stage = self.table(source).read(), self.table(target)
        archive = self.at(f"{target}_deleted_rows")
        archive.create_if_missing(stage.schema())
        result = run_hard_sync(stage, rows, keys, run_ts, archive=archive)
        self.show(source, target, f"{target}_deleted_rows")
        return result
