"""Key checks and the partial-batch upsert that quarantines bad batch rows.

Key checks are one aggregation per table, grouped by the declared key with map-side partial
aggregation, so a hot key (or a mass of NULL keys) is combined before the shuffle instead of
landing whole in one task.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockstep.functions.columns import align_columns, col, parse_keys, resolve
from lockstep.operators.diff import join_around_null_keys, key_is_null
from lockstep.operators.sync import SyncResult, run_hard_sync
from lockstep.sources.tables import VersionedTable

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def checked_int(c: Column) -> Column:
    """Cast to int, failing the job on a value outside the int range instead of wrapping."""
    return F.when(c.isNull(), F.lit(None).cast("int")).when(
        (c >= INT_MIN) & (c <= INT_MAX), c.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit("value out of int range: "), c.cast("string"))).cast("int"))


def utc_text_to_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss.SSSSSS`` text as a UTC time, whatever the session zone."""
    return F.to_timestamp(F.concat(text, F.lit("+0000")), "yyyy-MM-dd HH:mm:ss.SSSSSSZ")


def key_profile(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: rows, rows with a NULL key column, repeated keys and conflicting keys.

    A key is repeated when more than one row holds it, and conflicting when two of its rows
    differ in any column (NULL equal to NULL). NULL keys are counted apart and never repeat.
    """
    keys = resolve(df, keys)
    rest = [c for c in df.columns if c not in keys]
    aggs = [F.count(F.lit(1)).alias("_n")]
    if rest:
        packed = F.struct(*[col(c).alias(c) for c in rest])
        aggs += [F.min(packed).alias("_lo"), F.max(packed).alias("_hi")]
    per_key = df.groupBy(*[col(k) for k in keys]).agg(*aggs)
    is_null = key_is_null(keys)
    differ = ~F.col("_lo").eqNullSafe(F.col("_hi")) if rest else F.lit(False)
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(is_null, F.col("_n")).otherwise(0)), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count_if(~is_null & (F.col("_n") > 1)).cast("bigint").alias("repeated_keys"),
        F.count_if(~is_null & differ).cast("bigint").alias("conflicting_keys"),
    )


def key_report(inputs: Sequence[tuple[str, DataFrame, Sequence[str]]]) -> DataFrame:
    """:func:`key_profile` of several tables, one row per table, with ``ok`` when usable."""
    frames = [key_profile(df, keys).select(F.lit(name).alias("table_name"), "*") for name, df, keys in inputs]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.withColumn("ok", (F.col("null_keys") == 0) & (F.col("conflicting_keys") == 0))


def split_batch(batch: DataFrame, target: DataFrame, keys: str | Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split a batch into (accepted rows, quarantined rows with a ``reason``).

    The batch is projected on the columns it shares with ``target``; identical projected rows
    count once. Rows with a NULL key are quarantined as ``null_key``; every row of a key that
    has two different projected rows as ``conflicting_key``. Quarantined rows keep all their
    original columns and repeats; accepted rows are the projected rows of the other keys (their
    identical repeats are collapsed by the sync that applies them).
    """
    tkeys = resolve(target, parse_keys(keys))
    projected = align_columns(batch, target, cast=True)
    rest = [c for c in projected.columns if c not in tkeys]
    packed = F.struct(*[col(c).alias(c) for c in rest])
    flags = projected.filter(~key_is_null(tkeys)).groupBy(*[col(k) for k in tkeys]).agg(
        (~F.min(packed).eqNullSafe(F.max(packed))).alias("_conflict"))
    bkeys = resolve(batch, tkeys)
    labelled = join_around_null_keys(
        batch, flags.select(*[col(k).alias(b) for k, b in zip(tkeys, bkeys)], "_conflict"), bkeys, "left")
    reason = F.when(key_is_null(bkeys), "null_key").when(F.col("_conflict"), "conflicting_key")
    quarantined = labelled.select(*[col(c) for c in batch.columns], reason.alias("reason")).filter(
        F.col("reason").isNotNull())
    good = flags.filter(~F.col("_conflict")).select(*[col(k) for k in tkeys])
    accepted = join_around_null_keys(projected, good, tkeys, "left_semi")
    return accepted, quarantined


def apply_partial_batch(stage: VersionedTable, batch: DataFrame, key_source: DataFrame, keys: str | Sequence[str],
                        run_ts: _dt.datetime, quarantine: VersionedTable,
                        archive: VersionedTable | None = None) -> SyncResult:
    """Upsert a partial, dirty batch into a hard-sync stage, taking deletions from ``key_source``.

    Bad batch rows are written to ``quarantine`` (with the reason) and not applied; the rest is
    hard-synced with ``key_source`` deciding which keys survive, so keys absent from it are
    archived and removed, batch keys included.
    """
    current = stage.read()
    accepted, quarantined = split_batch(batch, current, keys)
    quarantine.overwrite(quarantined, {"operation": "quarantine", "run_ts": run_ts.isoformat()})
    return run_hard_sync(stage, accepted, keys, run_ts, key_source=key_source, archive=archive)
