"""Operators over a history of full extracts (one numbered load per extract).

A history table holds every row of every load, with a load number column (consecutive
integers) and an extraction time column. The operators here replay it into synced tables,
reconstruct the table as of a time, derive per-row validity intervals and profile each load.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lockstep.functions.columns import as_timestamp, col, parse_keys, resolve
from lockstep.operators.sync import SyncResult, archive_table_for, run_hard_sync, run_soft_sync
from lockstep.sources.tables import VersionedTable, broadcast_if_small


def payload_of(df: DataFrame, exclude: Sequence[str]) -> list[str]:
    skip = {e.lower() for e in exclude}
    return [c for c in df.columns if c.lower() not in skip]


def load_numbers(history: DataFrame, load_col: str) -> list[int]:
    """The load numbers present, in order (one small aggregate returned to the driver)."""
    return sorted(r[0] for r in history.select(load_col).distinct().collect() if r[0] is not None)


def applied_loads(table: VersionedTable) -> set:
    """Loads recorded as completed in the table's version log."""
    return {m["info"]["load"] for m in table.history() if "load" in m.get("info", {})}


def replay(table: VersionedTable, history: DataFrame, load_col: str, keys: str | Sequence[str],
           run_time: Callable[[int], _dt.datetime], mode: str = "hard", exclude: Sequence[str] = (),
           stop_after: int | None = None, archive: VersionedTable | None = None) -> list[SyncResult]:
    """Sync each load of ``history`` into ``table`` in load order, one version per load.

    ``mode`` is ``"hard"`` (vanished keys archived and removed) or ``"soft"`` (tombstones). Each
    committed version records its load number, so a rerun skips completed loads and resumes at
    the first one not completed; a load is never applied twice. ``stop_after`` ends the run after
    that load (to stop a long replay early). Every load is read back from the written version,
    which keeps each step's plan short.
    """
    done = applied_loads(table)
    columns = payload_of(history, [load_col, *exclude])
    results = []
    for k in load_numbers(history, load_col):
        if k in done:
            continue
        extract = history.filter(F.col(load_col) == k).select(*[col(c) for c in columns])
        info = {"load": k}
        if mode == "hard":
            results.append(run_hard_sync(table, extract, keys, run_time(k), archive=archive, info=info))
        else:
            res = run_soft_sync(table, extract, keys, run_time(k), info=info)
            if res.version is None:
                # Nothing changed: still record the load as completed.
                m = table.manifest()
                table.commit(m["parts"], table.schema(), dict(m.get("info", {}), **info,
                                                              operation="soft_sync_no_change"))
            results.append(res)
        if stop_after is not None and k == stop_after:
            break
    return results


def history_of_versions(table: VersionedTable, keys: str | Sequence[str]) -> DataFrame:
    """Every state of every key of a soft-synced table, with ``valid_from``, ``valid_to`` and ``is_current``, from the table's versions.

    Each sync stamps the rows it touches with its run time, so a version adds just the rows that carry the run time of its own sync. ``valid_to`` is
    the start of the key's next state, NULL for the current one. Keeps the table's columns except its audit times.
    """
    keys = resolve(table.read(), parse_keys(keys))
    changed = None
    for m in table.history():
        if m["info"].get("operation") != "soft_sync":
            continue
        touched = table.read(m["version"]).filter(F.col("updated_time") == as_timestamp(_dt.datetime.fromisoformat(m["info"]["run_ts"])))
        changed = touched if changed is None else changed.unionByName(touched)
    if changed is None:
        changed = table.read().limit(0)
    ends = F.lead("updated_time").over(Window.partitionBy(*[col(k) for k in keys]).orderBy("updated_time"))
    return (changed.withColumn("valid_to", ends).withColumn("is_current", F.col("valid_to").isNull())
            .withColumnRenamed("updated_time", "valid_from").drop("inserted_time"))


def as_of(history: DataFrame, load_col: str, time_col: str, at: _dt.datetime) -> DataFrame:
    """Rows of the latest load that counts at or before ``at``, identical repeats once.

    A load counts from the greatest ``time_col`` among its rows. Only the chosen load number
    returns to the driver, so the final read filters on it (and prunes by file statistics).
    """
    per_load = history.groupBy(load_col).agg(F.max(time_col).alias("_counted_at"))
    chosen = per_load.filter(F.col("_counted_at") <= as_timestamp(at)).agg(F.max(load_col)).first()[0]
    if chosen is None:
        return history.filter(F.lit(False))
    return history.filter(F.col(load_col) == chosen).distinct()


def version_history(history: DataFrame, load_col: str, keys: str | Sequence[str], payload: Sequence[str],
                    load_time: Callable[[Column], Column]) -> DataFrame:
    """Per key, each distinct version across the loads with ``valid_from`` / ``valid_to``.

    A version starts at a load holding the key when the previous load lacked it or held another
    payload; it ends at the first later load with another payload or without the key
    (``valid_to`` NULL while it lasts through the last load). Loads are numbered consecutively.
    One window pass sorted by (key, load); the grouping that follows reuses its partitioning.
    """
    keys = resolve(history, parse_keys(keys))
    row = F.struct(*[col(c).alias(c) for c in payload])
    # One exchange by key serves the de-duplication, the window and the grouping below.
    d = history.select(*[col(k) for k in keys], F.col(load_col).alias("_load"), row.alias("_row")) \
        .repartition(*[col(k) for k in keys]).dropDuplicates([*keys, "_load"])
    last_load = history.agg(F.max(load_col)).first()[0]
    w = Window.partitionBy(*[col(k) for k in keys]).orderBy("_load")
    prev_load = F.lag("_load").over(w)
    prev_row = F.lag("_row").over(w)
    start = prev_load.isNull() | (prev_load != F.col("_load") - 1) | ~prev_row.eqNullSafe(F.col("_row"))
    marked = d.withColumn("_start", start.cast("int"))
    marked = marked.withColumn("_vid", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    versions = marked.groupBy(*[col(k) for k in keys], "_vid").agg(
        F.min("_load").alias("_first"), F.max("_load").alias("_last"),
        F.min_by("_row", "_load").alias("_row"))
    valid_to = F.when(F.col("_last") >= last_load, F.lit(None).cast("timestamp")).otherwise(
        load_time(F.col("_last") + 1))
    out = versions.select(*[col(k) for k in keys], *[F.col("_row").getField(c).alias(c) for c in payload if c not in keys],
                          load_time(F.col("_first")).alias("valid_from"), valid_to.alias("valid_to"))
    ordered = [c for c in history.columns if c in keys or c in payload]
    return out.select(*[col(c) for c in ordered], "valid_from", "valid_to",
                      F.col("valid_to").isNull().alias("is_current"))


def transitions(history: DataFrame, load_col: str, keys: str | Sequence[str], value: Column,
                value_name: str = "value") -> DataFrame:
    """Per load, how many keys moved from one value to another since the previous load.

    Only keys present in both load k-1 and load k count, and only when the value changed (NULL
    counts as a value). Output: ``load_col``, ``from_<value_name>``, ``to_<value_name>``, ``keys``.
    One exchange by key serves the de-duplication and the window; the final count is partially
    aggregated, so a very common transition does not pile up in one task.
    """
    keys = resolve(history, parse_keys(keys))
    d = history.select(*[col(k) for k in keys], F.col(load_col).alias("_load"), value.alias("_v")) \
        .repartition(*[col(k) for k in keys]).dropDuplicates([*keys, "_load"])
    w = Window.partitionBy(*[col(k) for k in keys]).orderBy("_load")
    moved = d.select("_load", F.lag("_load").over(w).alias("_prev_load"), F.lag("_v").over(w).alias("_from"),
                     F.col("_v").alias("_to")) \
        .filter((F.col("_prev_load") == F.col("_load") - 1) & ~F.col("_from").eqNullSafe(F.col("_to")))
    return moved.groupBy(F.col("_load").alias(load_col), F.col("_from").alias(f"from_{value_name}"),
                         F.col("_to").alias(f"to_{value_name}")).agg(F.count(F.lit(1)).alias("keys"))


def load_profile(history: DataFrame, load_col: str, keys: str | Sequence[str], time_col: str,
                 updated_col: str, payload: Sequence[str], note_col: str) -> DataFrame:
    """Per load: rows, distinct keys, repeated rows, late changed rows and NULL notes.

    Fails the job when one key holds two different rows within a load. A late row is a distinct
    row of load k > 1 whose key is new or changed since load k-1 and whose ``updated_col`` is
    earlier than the first extraction time of load k-1. These times are one small row per load, sent
    to all tasks after a count, so that rows are never brought together by their load.
    """
    keys = resolve(history, parse_keys(keys))
    rest = [c for c in history.columns if c not in keys and c != load_col]
    allrow = F.struct(*[col(c).alias(c) for c in rest])
    # One exchange by key serves both the per-(load, key) aggregate and the window over loads.
    per = history.repartition(*[col(k) for k in keys]).groupBy(F.col(load_col).alias("_load"),
                                                                *[col(k) for k in keys]).agg(
        F.count(F.lit(1)).alias("_n"), F.min(allrow).alias("_lo"), F.max(allrow).alias("_hi"),
        F.count_if(col(note_col).isNull()).alias("_null_notes"))
    row = F.when(~F.col("_lo").eqNullSafe(F.col("_hi")), F.raise_error(
        F.concat(F.lit("load "), F.col("_load").cast("string"), F.lit(" holds two different rows for key ")
                 , F.to_json(F.struct(*[col(k) for k in keys]))))).otherwise(F.col("_lo"))
    per = per.withColumn("_row", row)
    pay = F.struct(*[F.col("_row").getField(c).alias(c) for c in payload if c not in keys])
    w = Window.partitionBy(*[col(k) for k in keys]).orderBy("_load")
    prev_load = F.lag("_load").over(w)
    prev_pay = F.lag(pay).over(w)
    new_or_changed = prev_load.isNull() | (prev_load != F.col("_load") - 1) | ~prev_pay.eqNullSafe(pay)
    per = per.withColumn("_changed", new_or_changed)
    first_extract = history.groupBy((F.col(load_col) + 1).alias("_load")).agg(F.min(time_col).alias("_prev_first_extract"))
    joined = per.join(broadcast_if_small(first_extract, 100_000), "_load", "left")
    late = (F.col("_changed") & F.col("_prev_first_extract").isNotNull()
            & (F.col("_row").getField(updated_col) < F.col("_prev_first_extract")))
    return joined.groupBy(F.col("_load").alias(load_col)).agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_claims"),
        (F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        F.count_if(late).cast("bigint").alias("late_rows"),
        F.sum("_null_notes").cast("bigint").alias("null_notes"))


def compare_tables(source: DataFrame, clone: DataFrame) -> DataFrame:
    """One row comparing two tables: schema equality, row counts and multiset differences.

    Both sides are tagged, unioned and grouped by the whole row once (NULL equal to NULL), so
    the multiset differences in both directions come out of a single shuffle. Tables of different
    schemas are compared as JSON text, with times to the microsecond.
    """
    exact = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    same_schema = [(f.name, f.dataType) for f in source.schema.fields] == \
                  [(f.name, f.dataType) for f in clone.schema.fields]
    names = source.columns
    s = source.select(F.struct(*[col(c).alias(c) for c in names]).alias("_r"), F.lit(1).alias("_side"))
    c = clone.select(F.struct(*[col(x).alias(n) for x, n in zip(clone.columns, names)]).alias("_r"),
                     F.lit(2).alias("_side")) if same_schema else \
        clone.select(F.to_json(F.struct(*[col(x) for x in clone.columns]), exact).alias("_r"), F.lit(2).alias("_side"))
    if not same_schema:
        s = s.select(F.to_json("_r", exact).alias("_r"), "_side")
    per_row = s.unionByName(c).groupBy("_r").agg(F.count_if(F.col("_side") == 1).alias("_a"),
                                                 F.count_if(F.col("_side") == 2).alias("_b"))
    return per_row.agg(
        F.lit(same_schema).alias("schema_equal"),
        F.coalesce(F.sum("_a"), F.lit(0)).cast("bigint").alias("source_rows"),
        F.coalesce(F.sum("_b"), F.lit(0)).cast("bigint").alias("clone_rows"),
        F.coalesce(F.sum(F.greatest(F.col("_a") - F.col("_b"), F.lit(0))), F.lit(0)).cast("bigint").alias("only_in_source"),
        F.coalesce(F.sum(F.greatest(F.col("_b") - F.col("_a"), F.lit(0))), F.lit(0)).cast("bigint").alias("only_in_clone"))


__all__ = ["payload_of", "load_numbers", "applied_loads", "replay", "as_of", "version_history", "transitions",
           "load_profile",
           "compare_tables", "archive_table_for"]
