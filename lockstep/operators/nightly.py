"""One nightly run over many tables, in which a bad source stops only its own table."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lockstep.functions.columns import parse_keys
from lockstep.operators.keys import key_profile
from lockstep.operators.sync import run_hard_sync
from lockstep.sources.tables import VersionedTable

REPORT = "table_name string, status string, inserted bigint, updated bigint, deleted bigint, unchanged bigint"


@dataclass
class TableSync:
    """A source snapshot to be hard-synced into a stage."""

    name: str
    source: DataFrame
    stage: VersionedTable
    keys: str | Sequence[str]


def sync_tables(syncs: Sequence[TableSync], run_ts: _dt.datetime, at_once: int = 4) -> DataFrame:
    """Hard-sync every source into its stage and report what changed, one row per table.

    A source with NULL keys or with different rows for one key is ``rejected`` before anything is written: its stage keeps its version, and its counts
    are NULL. Up to ``at_once`` tables are synced side by side. If a sync fails for another reason, the others still finish before the error is raised.
    """
    def run(sync: TableSync) -> tuple:
        profile = key_profile(sync.source, parse_keys(sync.keys)).first()
        if profile.null_keys or profile.conflicting_keys:
            return (sync.name, "rejected", None, None, None, None)
        counts = run_hard_sync(sync.stage, sync.source, sync.keys, run_ts).counts
        return (sync.name, "synced", *[counts[c] for c in ("inserted", "updated", "deleted", "unchanged")])

    with ThreadPoolExecutor(at_once) as pool:
        running = [pool.submit(run, sync) for sync in syncs]
    return syncs[0].stage.spark.createDataFrame([r.result() for r in running], REPORT)
