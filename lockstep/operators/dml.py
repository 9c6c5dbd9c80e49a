"""Row-level DML as DataFrame-to-DataFrame operators.

Each operator returns the table's new contents; writing them as a table version is up to the
caller (see :mod:`lockstep.sources.tables`). MERGE-style operators take the key columns as a
list or a comma-separated string. NULL keys never match (SQL ``=`` semantics).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from lockstep.functions.columns import (
    align_columns, as_timestamp, col, parse_keys, payload_columns, q, resolve, stamp_hard_audit, stamp_soft_audit,
)
from lockstep.operators.diff import (
    S, T, collapse_by_key, field, join_around_null_keys, key_is_null, pair_by_key, pair_partial_source, present,
)
from lockstep.operators.sync import hard_sync_frame


def _when_true(cond: Column | str) -> Column:
    c = F.expr(cond) if isinstance(cond, str) else cond
    return F.coalesce(c, F.lit(False))


def update_where(df: DataFrame, cond: Column | str, assignments: Mapping[str, Column | object]) -> DataFrame:
    """``UPDATE t SET c = v WHERE cond``: one projection, so every value sees the old row.

    A NULL condition leaves the row as it is.
    """
    hit = _when_true(cond)
    names = dict(zip([n.lower() for n in assignments], assignments.values()))
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for c in df.columns:
        if c.lower() in names:
            v = names[c.lower()]
            v = v if isinstance(v, Column) else F.lit(v)
            out.append(F.when(hit, v.cast(types[c])).otherwise(col(c)).alias(c))
        else:
            out.append(col(c))
    return df.select(*out)


def delete_where(df: DataFrame, cond: Column | str) -> DataFrame:
    """``DELETE FROM t WHERE cond``: rows whose condition is true go; NULL keeps the row."""
    return df.filter(~_when_true(cond))


def merge_upsert(target: DataFrame, source: DataFrame, keys: str | Sequence[str],
                 run_ts: _dt.datetime) -> DataFrame:
    """Upsert new and changed source rows with hard-sync audit columns; nothing is deleted.

    Matched rows with a different payload take the source payload, ``row_updated_time`` = run
    time and keep ``row_inserted_time``; new keys get both times; other rows stay.
    """
    out = hard_sync_frame(source, target, keys, run_ts, delete_missing=False)
    return out.select(*[col(c) for c in target.columns])


def merge_update_all(target: DataFrame, source: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """``WHEN MATCHED THEN UPDATE SET *``: matched rows take every source payload column.

    Values are taken as they are, NULLs included; audit columns and unmatched rows are kept.
    """
    keys = resolve(target, parse_keys(keys))
    src = collapse_by_key(align_columns(source, target, cast=True), keys)
    j = pair_by_key(src, target.filter(~key_is_null(keys)), keys, "right_outer")
    hit = present(S)
    out = []
    for c in target.columns:
        if c in keys:
            out.append(field(T, c).alias(c))
        elif c in src.columns:
            out.append(F.when(hit, field(S, c)).otherwise(field(T, c)).alias(c))
        else:
            out.append(field(T, c).alias(c))
    # NULL-key rows can never match; they skip the shuffle.
    return j.select(*out).unionByName(target.filter(key_is_null(keys)))


def merge_insert_only(target: DataFrame, source: DataFrame, keys: str | Sequence[str],
                      run_ts: _dt.datetime, audit: str = "soft") -> DataFrame:
    """``WHEN NOT MATCHED THEN INSERT *``: add source rows whose key the target lacks.

    New rows get the soft (or hard) audit values of an insert at ``run_ts``.
    """
    keys = resolve(target, parse_keys(keys))
    src = collapse_by_key(align_columns(source, target, cast=True), keys)
    new = src.join(target.select(*[col(k) for k in keys]).filter(~key_is_null(keys)), keys, "left_anti")
    stamped = stamp_soft_audit(new, run_ts) if audit == "soft" else stamp_hard_audit(new, run_ts)
    return target.unionByName(stamped, allowMissingColumns=True).select(*[col(c) for c in target.columns])


def merge_conditional_update(target: DataFrame, source: DataFrame, keys: str | Sequence[str],
                             run_ts: _dt.datetime) -> DataFrame:
    """``WHEN NOT MATCHED BY SOURCE AND is_deleted = false``: tombstone vanished live keys.

    Only ``updated_time``, ``operation`` and ``is_deleted`` change; rows already tombstoned keep
    their first deletion time, and NULL-key rows are left alone.
    """
    keys = resolve(target, parse_keys(keys))
    skeys = source.select(*[col(k).alias(k) for k in resolve(source, keys)]).distinct() \
        .withColumn("_in_source", F.lit(True))
    j = join_around_null_keys(target, skeys, keys, "left")
    hit = (~key_is_null(keys)) & F.col("_in_source").isNull() & ~F.coalesce(col("is_deleted"), F.lit(False))
    ts = as_timestamp(run_ts)
    out = []
    for c in target.columns:
        if c == "updated_time":
            out.append(F.when(hit, ts).otherwise(col(c)).alias(c))
        elif c == "operation":
            out.append(F.when(hit, F.lit("deleted")).otherwise(col(c)).alias(c))
        elif c == "is_deleted":
            out.append(F.when(hit, F.lit(True)).otherwise(col(c)).alias(c))
        else:
            out.append(col(c))
    return j.select(*out)


def merge_delete(target: DataFrame, deletions: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """``WHEN MATCHED THEN DELETE``: drop target rows whose key appears in ``deletions``.

    Repeated deletion keys do no harm (an anti join reads only their key columns).
    """
    keys = resolve(target, parse_keys(keys))
    dk = deletions.select(*[col(k).alias(k) for k in resolve(deletions, keys)])
    return join_around_null_keys(target, dk, keys, "left_anti")


def latest_per_key(df: DataFrame, keys: str | Sequence[str], order_by: str) -> DataFrame:
    """One row per key (NULL keys form one group): the row with the greatest ``order_by``.

    Ties between different rows resolve to the greatest row in column order. One aggregation,
    with map-side partial aggregation, so a hot key does not pile up in one task.
    """
    keys = resolve(df, parse_keys(keys))
    rest = [c for c in df.columns if c not in keys]
    best = F.max(F.struct(col(order_by).alias("_o"), *[col(c).alias(c) for c in rest])).alias("_best")
    agg = df.groupBy(*[col(k) for k in keys]).agg(best)
    return agg.select(*[col(k) for k in keys], *[F.col("_best").getField(c).alias(c) for c in rest]) \
        .select(*[col(c) for c in df.columns])


def _as_number(c: Column, dtype: DataType) -> Column:
    """An order-preserving number for a timestamp, date or numeric column (so it can be negated)."""
    name = dtype.typeName()
    if name in ("timestamp", "timestamp_ntz"):
        return F.unix_micros(c.cast("timestamp"))
    if name == "date":
        return F.unix_date(c)
    if name in ("byte", "short", "integer", "long", "float", "double", "decimal"):
        return c
    raise TypeError(f"cannot order by a {dtype.simpleString()} column")


def newest_per_key(batch: DataFrame, keys: Sequence[str], ts_col: str, compare: Sequence[str]) -> DataFrame:
    """Per non-NULL key, the batch row with the greatest ``ts_col``; keys whose top rows differ
    in ``compare`` columns are dropped (the winner would be ambiguous).

    One aggregation: the maximum of (ts, row) and the minimum of (-ts, row) are the greatest and
    the least row among those at the top time; the key is ambiguous when they differ.
    """
    rest = [c for c in compare if c not in keys]
    row = [col(c).alias(c) for c in rest]
    order = _as_number(col(ts_col), batch.schema[ts_col].dataType)
    hi = F.max(F.struct(order.alias("_o"), *row)).alias("_hi")
    lo = F.min(F.struct((-order).alias("_o"), *row)).alias("_lo")
    agg = batch.filter(~key_is_null(list(keys))).groupBy(*[col(k) for k in keys]).agg(hi, lo)
    same = F.struct(*[F.col("_hi").getField(c) for c in rest]).eqNullSafe(
        F.struct(*[F.col("_lo").getField(c) for c in rest]))
    return agg.filter(same).select(*[col(k) for k in keys], *[F.col("_hi").getField(c).alias(c) for c in rest])


def merge_newer_only(stage: DataFrame, batch: DataFrame, keys: str | Sequence[str], ts_col: str,
                     run_ts: _dt.datetime) -> DataFrame:
    """Upsert a batch where it is newer by ``ts_col``, so late re-sent rows cannot win.

    Per key the newest batch row is taken (keys whose newest rows disagree are skipped); it
    replaces a stage row only when strictly newer. New keys are inserted; stage-only keys stay.
    Hard-sync audit values are applied to changed and new rows. A batch much smaller than the
    stage is broadcast (after a bounded count), so the stage itself is not shuffled.
    """
    keys = resolve(stage, parse_keys(keys))
    aligned = align_columns(batch, stage, cast=True)
    ts_name = resolve(stage, [ts_col])[0]
    win = newest_per_key(aligned, keys, ts_name, aligned.columns)
    j = pair_partial_source(win, stage, keys)
    types = {f.name: f.dataType for f in stage.schema.fields}
    ins = ~present(T)
    newer = present(S) & present(T) & (field(S, ts_name) > field(T, ts_name))
    ts = as_timestamp(run_ts)
    out = []
    for c in stage.columns:
        if c in keys:
            out.append(col(c))
        elif c == "is_deleted":
            out.append(F.when(ins | newer, F.lit(0)).otherwise(field(T, c)).cast(types[c]).alias(c))
        elif c == "row_inserted_time":
            out.append(F.when(ins, ts).otherwise(field(T, c)).alias(c))
        elif c == "row_updated_time":
            out.append(F.when(ins | newer, ts).otherwise(field(T, c)).alias(c))
        elif c in win.columns:
            out.append(F.when(ins | newer, field(S, c)).otherwise(field(T, c)).alias(c))
        else:
            out.append(F.when(ins, F.lit(None).cast(types[c])).otherwise(field(T, c)).alias(c))
    return j.select(*out)


def insert_values(spark: SparkSession, table: DataFrame, columns: Sequence[str], rows: Sequence[Sequence],
                  ) -> DataFrame:
    """``INSERT INTO t (cols) VALUES ...``: literal rows cast to the table's types.

    Unlisted columns are NULL. Values that cannot be cast raise (ANSI casts).
    """
    names = resolve(table, columns)
    types = {f.name: f.dataType for f in table.schema.fields}
    raw = StructType([StructField(n, types[n]) for n in names])
    lit_df = spark.createDataFrame([tuple(r) for r in rows], raw)
    typed = lit_df.select(*[col(n).cast(types[n]).alias(n) for n in names])
    return table.unionByName(typed, allowMissingColumns=True)


def append_by_name(table: DataFrame, rows: DataFrame) -> DataFrame:
    """``INSERT INTO t SELECT ...`` by column name: unknown columns dropped, missing ones NULL."""
    aligned = align_columns(rows, table, exclude=(), cast=True)
    return table.unionByName(aligned, allowMissingColumns=True).select(*[col(c) for c in table.columns])


def can_up_cast(spark: SparkSession, src: DataType, dst: DataType) -> bool:
    """Whether ``src`` values convert to ``dst`` without loss (Spark's own up-cast rule)."""
    if src == dst:
        return True
    jvm = spark._jvm
    jdt = jvm.org.apache.spark.sql.types.DataType
    cast = jvm.org.apache.spark.sql.catalyst.expressions.Cast
    return bool(cast.canUpCast(jdt.fromJson(src.json()), jdt.fromJson(dst.json())))


def overwrite_merge_schema(spark: SparkSession, old: DataFrame, new: DataFrame) -> DataFrame:
    """Replace all rows with ``new`` while merging schemas.

    Columns: the old table's columns in order, then the new-only columns. Values are matched by
    name (ignoring case) and cast to the existing types; a column whose type cannot be cast
    safely raises before anything is written.
    """
    new_lookup = {c.lower(): c for c in new.columns}
    new_types = {f.name: f.dataType for f in new.schema.fields}
    out = []
    for f in old.schema.fields:
        src = new_lookup.get(f.name.lower())
        if src is None:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        if not can_up_cast(spark, new_types[src], f.dataType):
            raise TypeError(f"column {f.name}: cannot safely cast {new_types[src].simpleString()} "
                            f"to {f.dataType.simpleString()}")
        out.append(col(src).cast(f.dataType).alias(f.name))
    old_names = {c.lower() for c in old.columns}
    out += [col(c) for c in new.columns if c.lower() not in old_names]
    return new.select(*out)


__all__ = [
    "update_where", "delete_where", "merge_upsert", "merge_update_all", "merge_insert_only",
    "merge_conditional_update", "merge_delete", "latest_per_key", "newest_per_key", "merge_newer_only",
    "insert_values", "append_by_name", "can_up_cast", "overwrite_merge_schema", "payload_columns", "Clause", "merge",
]


@dataclass
class Clause:
    """One ``WHEN ... THEN`` clause of :func:`merge`.

    ``action`` is ``"update"``, ``"delete"`` or ``"insert"``. ``condition`` and the values in
    ``assign`` are Column expressions or SQL text over the struct columns ``source`` and
    ``target`` (``"target.is_deleted = false"``, ``"source.email"``). An update or insert
    without ``assign`` takes every source column by name (``UPDATE SET *`` / ``INSERT *``).
    """

    action: str
    condition: Column | str | None = None
    assign: Mapping[str, Column | str | object] | None = None


def _expr(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.expr(value)
    return F.lit(value)


def merge(target: DataFrame, source: DataFrame, keys: str | Sequence[str], matched: Sequence[Clause] = (),
          not_matched: Sequence[Clause] = (), not_matched_by_source: Sequence[Clause] = ()) -> DataFrame:
    """``MERGE INTO target USING source ON keys`` with ordered clause lists; returns the new target.

    For every row the first clause whose condition holds decides what happens; a target row no
    clause claims is kept, a source row no clause claims is not inserted. Identical repeated
    source rows count once; two different source rows for one key raise (the merge would be
    ambiguous). NULL keys never match. One full outer join, one projection, one filter.
    """
    keys = resolve(target, parse_keys(keys))
    src = collapse_by_key(align_columns(source, target, cast=True), keys)
    j = pair_by_key(src, target, keys).withColumnRenamed(S, "source").withColumnRenamed(T, "target")
    has_s, has_t = F.col("source").isNotNull(), F.col("target").isNotNull()
    groups = [(has_s & has_t, matched), (has_s & ~has_t, not_matched), (~has_s & has_t, not_matched_by_source)]
    clauses: list[tuple[Column, Clause]] = []
    for scope, group in groups:
        for c in group:
            if c.action not in ("update", "delete", "insert"):
                raise ValueError(f"unknown merge action {c.action!r}")
            cond = scope if c.condition is None else scope & F.coalesce(_expr(c.condition), F.lit(False))
            clauses.append((cond, c))
    pick = F.lit(-1)
    for i in reversed(range(len(clauses))):
        pick = F.when(clauses[i][0], F.lit(i)).otherwise(pick)
    j = j.withColumn("_clause", pick)
    types = {f.name: f.dataType for f in target.schema.fields}
    out = []
    for c in target.columns:
        value = F.col(f"target.{q(c)}")
        for i, (_, clause) in enumerate(clauses):
            if clause.action == "delete":
                continue
            assign = {k.lower(): v for k, v in (clause.assign or {}).items()}
            if clause.assign is None and c in src.columns:
                new = F.col(f"source.{q(c)}")
            elif c.lower() in assign:
                new = _expr(assign[c.lower()]).cast(types[c])
            elif clause.action == "insert":
                new = F.lit(None).cast(types[c])
            else:
                continue
            value = F.when(F.col("_clause") == i, new).otherwise(value)
        out.append(value.alias(c))
    deletes = [i for i, (_, cl) in enumerate(clauses) if cl.action == "delete"]
    keep = (has_t & ~F.col("_clause").isin(deletes)) if deletes else has_t
    keep = keep | (~has_t & (F.col("_clause") >= 0))
    return j.filter(keep).select(*out)
