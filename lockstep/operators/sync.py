"""Incremental synchronisation of a target table with a source snapshot.

Two conventions are supported:

* **Soft sync** keeps deleted keys as tombstones. Audit columns after the payload:
  ``inserted_time, updated_time, operation, is_deleted`` (boolean).
* **Hard sync** removes deleted keys from the target and appends them to a separate archive.
  Audit columns: ``is_deleted`` (int, 0 live / 1 archived), ``row_inserted_time``,
  ``row_updated_time``.

Each sync is one plan: the source is collapsed to one row per key (the job fails on NULL keys
or on two different rows for one key, so nothing is committed), lined up with the target by a
single join on the key, and every output column is a ``CASE`` over the match. The target is
shuffled once and the source once; counts of inserted, updated, deleted and unchanged rows are
collected with ``observe`` while the result is written, so no extra pass is needed.

Column rules: the source is projected onto the columns it shares with the target (names matched
ignoring case, values cast to the target's types); source-only columns are dropped;
target-only columns are kept on update and NULL on insert. Audit columns are never compared.
An empty source deletes (or tombstones) every row.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field as dc_field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from lockstep.functions.columns import (
    align_columns, as_timestamp, col, parse_keys, payload_columns, resolve, resolve_run_ts,
)
from lockstep.operators.diff import (
    S, T, collapse_by_key, field, join_around_null_keys, key_is_null, pair_by_key, pair_partial_source, present, rows_differ,
)
from lockstep.sources.tables import VersionedTable, read_parts

CHANGE = "_change"
CHANGE_KINDS = ("inserted", "updated", "deleted", "unchanged", "passthrough")
DEST = "_dest"


@dataclass
class SyncResult:
    """What one sync run did."""

    version: int | None
    counts: dict = dc_field(default_factory=dict)
    archive_version: int | None = None
    run_ts: _dt.datetime | None = None


def _prepare(source: DataFrame, target: DataFrame, keys: str | Sequence[str], ignore_columns: Iterable[str],
             validate: bool):
    keys = resolve(target, parse_keys(keys))
    src = align_columns(source, target, cast=True)
    missing = [k for k in keys if k not in src.columns]
    if missing:
        raise ValueError(f"source lacks key columns {missing}")
    src = collapse_by_key(src, keys, validate)
    payload = payload_columns(target, keys, ignore_columns)
    compared = [c for c in payload if c in src.columns]
    return keys, src, compared


def soft_sync_frame(source: DataFrame, target: DataFrame, keys: str | Sequence[str],
                    run_ts: _dt.datetime, null_safe: bool = True, ignore_columns: Iterable[str] = (),
                    validate: bool = True) -> DataFrame:
    """The soft-synced target (target columns) plus a ``_change`` column for counting.

    * key in both, payload differs or the target row is a tombstone: source payload,
      ``inserted_time`` kept, ``updated_time`` = run time, ``'updated'``, live;
    * key only in the source: both times = run time, ``'inserted'``, live;
    * live target key missing from the source: payload kept, ``updated_time`` = run time,
      ``'deleted'``, ``is_deleted`` true;
    * everything else (same payload, old tombstones, NULL-key rows) is unchanged.

    ``null_safe=False`` compares with plain ``!=``, which misses changes to or from NULL.
    """
    keys, src, compared = _prepare(source, target, keys, ignore_columns, validate)
    types = {f.name: f.dataType for f in target.schema.fields}
    ts = as_timestamp(run_ts)
    keyed = target.filter(~key_is_null(keys))
    null_keyed = target.filter(key_is_null(keys))
    j = pair_by_key(src, keyed, keys)

    tomb = F.coalesce(field(T, "is_deleted"), F.lit(False))
    differs = rows_differ([field(S, c) for c in compared], [field(T, c) for c in compared], null_safe)
    change = (F.when(~present(T), "inserted").when(present(S) & (differs | tomb), "updated")
              .when(~present(S) & ~tomb, "deleted").otherwise("unchanged"))
    # The change kind is computed once per row; every output column then tests it.
    j = j.select(*[col(k) for k in keys], S, T, change.alias(CHANGE))
    kind = F.col(CHANGE)
    ins, upd, dele = kind == "inserted", kind == "updated", kind == "deleted"

    out = []
    for c in target.columns:
        if c in keys:
            out.append(col(c))
        elif c == "inserted_time":
            out.append(F.when(ins, ts).otherwise(field(T, c)).alias(c))
        elif c == "updated_time":
            out.append(F.when(ins | upd | dele, ts).otherwise(field(T, c)).alias(c))
        elif c == "operation":
            out.append(F.when(ins | upd | dele, kind).otherwise(field(T, c)).alias(c))
        elif c == "is_deleted":
            out.append(F.when(ins | upd, F.lit(False)).when(dele, F.lit(True))
                       .otherwise(field(T, c)).cast(types[c]).alias(c))
        elif c in src.columns:
            out.append(F.when(ins | upd, field(S, c)).otherwise(field(T, c)).alias(c))
        else:
            out.append(F.when(ins, F.lit(None).cast(types[c])).otherwise(field(T, c)).alias(c))
    synced = j.select(*out, kind.alias(CHANGE))
    passthrough = null_keyed.select(*[col(c) for c in target.columns], F.lit("passthrough").alias(CHANGE))
    return synced.unionByName(passthrough)


def hard_sync_frame(source: DataFrame, stage: DataFrame, keys: str | Sequence[str], run_ts: _dt.datetime,
                    key_source: DataFrame | None = None, null_safe: bool = True,
                    ignore_columns: Iterable[str] = (), validate: bool = True,
                    delete_missing: bool = True) -> DataFrame:
    """The hard-synced stage rows and the rows to archive, told apart by ``_dest``.

    Rows with ``_dest = 'stage'`` are the new stage; rows with ``_dest = 'archive'`` are the
    removed rows as they go to the archive (``is_deleted`` 1, ``row_updated_time`` = run time,
    ``row_inserted_time`` kept). New and changed source rows are upserted first; a key is then
    kept only if ``key_source`` (the source itself by default) holds it, so with a partial
    ``source`` batch a new key missing from ``key_source`` is inserted and archived in one run.
    """
    keys, src, compared = _prepare(source, stage, keys, ignore_columns, validate)
    types = {f.name: f.dataType for f in stage.schema.fields}
    ts = as_timestamp(run_ts)
    if key_source is not None and delete_missing:
        kset = key_source.select(*[col(k).alias(k) for k in resolve(key_source, keys)]).distinct() \
            .withColumn("_kept", F.lit(True))
        j = pair_partial_source(src.join(kset, keys, "left"), join_around_null_keys(stage, kset, keys, "left"), keys)
    else:
        j = pair_by_key(src, stage, keys)

    differs = rows_differ([field(S, c) for c in compared], [field(T, c) for c in compared], null_safe)
    if not delete_missing:
        kept = F.lit(True)
    elif key_source is not None:
        kept = F.coalesce(field(S, "_kept"), field(T, "_kept"), F.lit(False))
    else:
        kept = present(S)
    upsert = F.when(~present(T), "inserted").when(present(S) & differs, "updated").otherwise("unchanged")
    # The upsert kind and the keep flag are computed once per row; output columns test them.
    j = j.select(*[col(k) for k in keys], S, T, upsert.alias("_upsert"), kept.alias("_keep"))
    ins, upd, keep = F.col("_upsert") == "inserted", F.col("_upsert") == "updated", F.col("_keep")
    change = F.when(~keep, "deleted").otherwise(F.col("_upsert"))

    out = []
    for c in stage.columns:
        if c in keys:
            out.append(col(c))
        elif c == "is_deleted":
            out.append(F.when(~keep, F.lit(1)).when(ins | upd, F.lit(0)).otherwise(field(T, c))
                       .cast(types[c]).alias(c))
        elif c == "row_inserted_time":
            out.append(F.when(ins, ts).otherwise(field(T, c)).alias(c))
        elif c == "row_updated_time":
            out.append(F.when(~keep | ins | upd, ts).otherwise(field(T, c)).alias(c))
        elif c in src.columns:
            out.append(F.when(ins | upd, field(S, c)).otherwise(field(T, c)).alias(c))
        else:
            out.append(F.when(ins, F.lit(None).cast(types[c])).otherwise(field(T, c)).alias(c))
    return j.select(*out, F.when(keep, "stage").otherwise("archive").alias(DEST), change.alias(CHANGE))


def _count_changes(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    metrics = [F.count_if(F.col(CHANGE) == k).alias(k) for k in CHANGE_KINDS]
    return df.observe(obs, *metrics), obs


def _counts(obs: Observation) -> dict:
    got = obs.get
    return {k: int(got.get(k) or 0) for k in CHANGE_KINDS}


def run_soft_sync(target: VersionedTable, source: DataFrame, keys: str | Sequence[str],
                  run_ts: _dt.datetime | None = None, null_safe: bool = True,
                  ignore_columns: Iterable[str] = (), info: dict | None = None) -> SyncResult:
    """Soft-sync ``source`` into the current version of ``target`` and commit the next version.

    The run time is fixed once for every touched row. When nothing changed no version is
    written. The previous version stays readable.
    """
    run_ts = resolve_run_ts(target.spark, run_ts)
    base = target.latest_version()
    frame = soft_sync_frame(source, target.read(base), keys, run_ts, null_safe, ignore_columns)
    frame, obs = _count_changes(frame, "soft_sync")
    path = target.write_data(frame.drop(CHANGE))
    counts = _counts(obs)
    if counts["inserted"] + counts["updated"] + counts["deleted"] == 0:
        target.discard_data(path)
        return SyncResult(None, counts, run_ts=run_ts)
    meta = dict(info or {}, operation="soft_sync", run_ts=run_ts.isoformat(), read_version=base, counts=counts)
    version = target.commit([{"path": path}], target.schema(base), meta, version=base + 1)
    return SyncResult(version, counts, run_ts=run_ts)


def archive_table_for(stage: VersionedTable, archive_root: str | None = None) -> VersionedTable:
    """The deleted-rows archive of a stage: ``<stage root>_deleted_rows`` unless given."""
    return VersionedTable(stage.spark, archive_root or f"{stage.root}_deleted_rows")


def repair_archive(stage: VersionedTable, archive: VersionedTable) -> int | None:
    """Finish the archive append that a hard-sync run still owes.

    The stage version is the commit point of a hard-sync run; it notes the file set of the rows it
    removed, and later versions inherit that note, whoever writes them. If the run stopped before
    appending those rows to the archive, this appends them now: to the archive that the run was given, even if the next
    run uses another. That archive notes the last file set it got from each stage, so running it again adds nothing.
    """
    version = None
    for owed in stage.notes().get("owed", []):
        creditor = archive if owed["archive"] == archive.root else VersionedTable(stage.spark, owed["archive"])
        paid = creditor.notes().get("paid", {})
        if paid.get(stage.root) == owed["batch"]:
            continue
        creditor.create_if_missing(stage.schema())
        version = creditor.append_parts([{"path": owed["path"]}], stage.schema(), batch=owed["batch"], notes={"paid": {**paid, stage.root: owed["batch"]}},
                                        info={"operation": "archive", "stage_version": owed["version"]})
    return version


def run_hard_sync(stage: VersionedTable, source: DataFrame, keys: str | Sequence[str],
                  run_ts: _dt.datetime | None = None, key_source: DataFrame | None = None,
                  archive: VersionedTable | None = None, null_safe: bool = True,
                  ignore_columns: Iterable[str] = (), info: dict | None = None) -> SyncResult:
    """Hard-sync ``source`` into ``stage``: upsert, then archive and remove vanished keys.

    One Spark job computes and writes both the new stage rows and the removed rows (as two
    partitions of one output). The stage version is committed first and names the removed
    rows' file set; the archive append that follows is idempotent, and an interrupted run is
    completed by :func:`repair_archive` (called at the start of every run), so each removed row
    is archived exactly once even when runs are retried. The archive is created with the
    stage's schema on first use and written by column name.
    """
    archive = archive or archive_table_for(stage)
    repair_archive(stage, archive)
    run_ts = resolve_run_ts(stage.spark, run_ts)
    base = stage.latest_version()
    current = stage.read(base)
    frame = hard_sync_frame(source, current, keys, run_ts, key_source, null_safe, ignore_columns)
    frame, obs = _count_changes(frame, "hard_sync")
    path = stage.write_data(frame.drop(CHANGE), partition_by=DEST)
    counts = _counts(obs)
    version = base + 1
    # A partition without rows has no files.
    removed = {"path": f"{path}/{DEST}=archive", "batch": path.rsplit("/", 1)[-1], "version": version, "archive": archive.root} if counts["deleted"] else None
    left = [{"path": f"{path}/{DEST}=stage"}] if sum(counts.values()) > counts["deleted"] else []
    meta = dict(info or {}, operation="hard_sync", run_ts=run_ts.isoformat(), read_version=base, counts=counts, archive_part=removed)
    stage.commit(left, stage.schema(base), meta, version=version, notes={"owed": [removed] if removed else []})
    archive_version = repair_archive(stage, archive)
    return SyncResult(version, counts, archive_version, run_ts)


def archived_in(stage: VersionedTable, version: int | None = None) -> DataFrame:
    """The rows a hard-sync version removed, as appended to the archive by that run."""
    m = stage.manifest(version)
    owed = m.get("info", {}).get("archive_part")
    schema = stage.schema(m["version"])
    if not owed:
        return stage.spark.createDataFrame([], schema)
    return read_parts(stage.spark, {"schema": m["schema"], "parts": [{"path": owed["path"]}]})


def restore_keys(stage: VersionedTable, archive: DataFrame, wanted: DataFrame, keys: str | Sequence[str], run_ts: _dt.datetime) -> int | None:
    """Bring archived rows back into a hard-sync stage, for the keys in ``wanted`` that it lacks; returns the new version.

    Each gets the payload of its archive row with the latest ``row_updated_time`` and the audit columns of a new row. Keys that the stage has,
    or the archive lacks, add nothing; without any row to add no version is written. The new rows are appended, so the stage is not rewritten.
    """
    keys = resolve(archive, parse_keys(keys))
    names = [col(k) for k in keys]
    latest = archive.join(wanted.select(*names).distinct(), keys, "left_semi").join(stage.read().select(*names), keys, "left_anti")
    latest = latest.groupBy(*names).agg(F.max_by(F.struct(*[col(c) for c in archive.columns]), "row_updated_time").alias("_row")).select("_row.*")
    stamps = {"is_deleted": F.lit(0), "row_inserted_time": as_timestamp(run_ts), "row_updated_time": as_timestamp(run_ts)}
    rows = latest.select(*[stamps.get(f.name, col(f.name)).cast(f.dataType).alias(f.name) for f in stage.schema().fields])
    path = stage.write_data(rows)
    if stage.spark.read.schema(rows.schema).parquet(path).isEmpty():
        stage.discard_data(path)
        return None
    return stage.append_parts([{"path": path}], stage.schema(), info={"operation": "restore_keys", "run_ts": run_ts.isoformat()})


REPORT_SCHEMA = ("mode string, inserted bigint, updated bigint, deleted bigint, unchanged bigint, "
                 "rows_after bigint")


def report_row(mode: str, result: SyncResult) -> tuple:
    """(mode, inserted, updated, deleted, unchanged, rows_after) for a sync run report.

    Soft sync: ``deleted`` counts newly tombstoned rows and the table keeps every row.
    Hard sync: ``deleted`` counts archived rows, which leave the table.
    """
    c = result.counts
    kept = c["inserted"] + c["updated"] + c["unchanged"]
    rows_after = kept + c.get("passthrough", 0) + (c["deleted"] if mode == "soft" else 0)
    return (mode, c["inserted"], c["updated"], c["deleted"], c["unchanged"], rows_after)


def vanished_rows(stage: DataFrame, source: DataFrame, keys: str | Sequence[str], run_ts: _dt.datetime) -> DataFrame:
    """Stage rows whose key the source lacks, stamped as archive rows (is_deleted 1, deleted at run time)."""
    keys = resolve(stage, parse_keys(keys))
    sk = source.select(*[col(k).alias(t) for k, t in zip(resolve(source, keys), keys)])
    gone = join_around_null_keys(stage, sk, keys, "left_anti")
    types = {f.name: f.dataType for f in stage.schema.fields}
    ts = as_timestamp(run_ts)
    out = [F.lit(1).cast(types[c]).alias(c) if c == "is_deleted" else ts.alias(c) if c == "row_updated_time"
           else col(c) for c in stage.columns]
    return gone.select(*out)


def archive_vanished(stage: VersionedTable, archive: VersionedTable, source: DataFrame,
                     keys: str | Sequence[str], run_ts: _dt.datetime) -> int:
    """Append the current stage's vanished rows to the archive, once per (stage version, run time).

    The archive is created with the stage's schema if missing and written by column name; a
    retry of the same run replaces its own earlier batch instead of adding rows again.
    """
    base = stage.latest_version()
    archive.create_if_missing(stage.schema(base))
    rows = vanished_rows(stage.read(base), source, keys, run_ts)
    aligned = rows.select(*[col(c) for c in archive.schema().fieldNames()])
    return archive.append(aligned, batch=f"stage-v{base}@{run_ts.isoformat()}",
                          info={"operation": "archive", "stage_version": base})


def _as_frame(spark, table) -> DataFrame:
    """A DataFrame for a versioned-table root, a catalog table name or a DataFrame."""
    if isinstance(table, DataFrame):
        return table
    if isinstance(table, VersionedTable):
        return table.read()
    if "/" in table or ":" in table:
        return VersionedTable(spark, table).read()
    return spark.table(table)


def sync_into_stage(source_df: DataFrame, primary_key: str | Sequence[str], source_table, target_table,
                    run_ts: _dt.datetime | None = None) -> SyncResult:
    """Hard-sync a curated batch into a stage table, taking deletions from the full source table.

    ``primary_key`` may name several columns separated by commas. ``source_table`` is a catalog
    table name, a versioned-table root or a DataFrame; ``target_table`` is a versioned-table root
    (or :class:`VersionedTable`). New and changed rows of ``source_df`` are upserted, and stage
    keys missing from ``source_table`` are archived to ``<target>_deleted_rows`` and removed.
    """
    spark = source_df.sparkSession
    stage = target_table if isinstance(target_table, VersionedTable) else VersionedTable(spark, target_table)
    return run_hard_sync(stage, source_df, primary_key, run_ts, key_source=_as_frame(spark, source_table))
