"""Compare a source snapshot with a target table by key.

The building blocks:

* :func:`collapse_by_key` turns a source whose repeated keys are identical copies into one row
  per key, and fails the job if a key is NULL or holds two different rows. It is a single
  aggregation shuffled by key, and its output stays partitioned by key, so a following join on
  the same key does not shuffle the source again.
* :func:`pair_by_key` lines up both sides by key with one join, each side packed into a struct
  column (NULL when the side lacks the key). Every classifier below is a projection over it.

Payloads are compared as structs with null-safe equality: NULL equals NULL, strings compare
exactly, nested structs and arrays compare element by element. Row hashes are never used to
decide equality.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockstep.functions.columns import col, parse_keys, payload_columns, q, resolve, rows_differ, shared_columns

S = "_s"
T = "_t"


def key_is_null(keys: Sequence[str], alias: str | None = None) -> Column:
    out = col(keys[0], alias).isNull()
    for k in keys[1:]:
        out = out | col(k, alias).isNull()
    return out


def join_around_null_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """A left-preserving equi-join (``left``, ``left_anti`` or ``left_semi``) on ``keys`` in which
    left rows with a NULL key skip the shuffle.

    Such rows can never match, yet a shuffle would send all of them to one task; here they are
    passed around the join and unioned back (right-side columns NULL for a left join).
    """
    null_key = key_is_null(keys)
    joined = left.filter(~null_key).join(right, list(keys), how)
    if how == "left_semi":
        return joined
    bypass = left.filter(null_key)
    if how == "left":
        extra = [f for f in right.schema.fields if f.name not in keys]
        bypass = bypass.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in extra])
    return joined.unionByName(bypass.select(*joined.columns))


def collapse_by_key(df: DataFrame, keys: Sequence[str], validate: bool = True) -> DataFrame:
    """One row per key, for inputs whose repeated keys are identical copies.

    With ``validate`` the job raises (and so writes nothing) when a key is NULL or when one key
    holds two rows that differ in any column, NULL equal to NULL.
    """
    keys = resolve(df, keys)
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        out = df.select(*[col(k) for k in keys]).distinct()
        if validate:
            out = out.select(*[F.when(key_is_null(keys), F.raise_error(F.lit("NULL key in sync source")))
                               .otherwise(col(k)).alias(k) for k in keys])
        return out
    packed = F.struct(*[col(c) for c in rest])
    agg = df.groupBy(*[col(k) for k in keys]).agg(F.min(packed).alias("_lo"), F.max(packed).alias("_hi"))
    row = F.col("_lo")
    if validate:
        bad_key = key_is_null(keys)
        conflict = ~F.col("_lo").eqNullSafe(F.col("_hi"))
        row = (F.when(bad_key, F.raise_error(F.lit("NULL key in sync source")))
               .when(conflict, F.raise_error(F.concat(F.lit("conflicting rows for key "),
                                                     F.to_json(F.struct(*[col(k) for k in keys])))))
               .otherwise(F.col("_lo")))
    return agg.select(*[col(k) for k in keys], row.alias("_row")).select(
        *[col(c) if c in keys else F.col(f"_row.{q(c)}") for c in df.columns])


def pair_by_key(source: DataFrame, target: DataFrame, keys: Sequence[str], how: str = "full_outer") -> DataFrame:
    """Join both sides on equal, non-NULL keys.

    Output columns: the key columns (taken from whichever side has the row), ``_s`` holding the
    source row as a struct and ``_t`` the target row; a side's struct is NULL when it lacks the
    key. NULL keys never match, as with SQL ``=``.
    """
    skeys = resolve(source, keys)
    tkeys = resolve(target, keys)
    s = source.select(*[col(k).alias(f"_sk{i}") for i, k in enumerate(skeys)],
                      F.struct(*[col(c) for c in source.columns]).alias(S))
    t = target.select(*[col(k).alias(f"_tk{i}") for i, k in enumerate(tkeys)],
                      F.struct(*[col(c) for c in target.columns]).alias(T))
    cond = None
    for i in range(len(tkeys)):
        c = F.col(f"_sk{i}") == F.col(f"_tk{i}")
        cond = c if cond is None else cond & c
    j = s.join(t, cond, how)
    return j.select(*[F.coalesce(F.col(f"_tk{i}"), F.col(f"_sk{i}")).alias(k) for i, k in enumerate(tkeys)],
                    F.col(S), F.col(T))


def pair_partial_source(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like :func:`pair_by_key` (full outer), for a source that is usually much smaller than the target.

    The target is joined with the source, and the source keys that the target lacks follow from an
    anti join with its key columns alone. Both joins leave Spark free to broadcast a side that is small in
    bytes, in which case the target is not shuffled. Target rows with a NULL key pass around the join.
    Source keys must be unique and non-NULL.
    """
    tkeys = resolve(target, keys)
    skeys = resolve(source, keys)
    s = source.select(*[col(k).alias(t) for k, t in zip(skeys, tkeys)], F.struct(*[col(c) for c in source.columns]).alias(S))
    t = target.select(*[col(k) for k in tkeys], F.struct(*[col(c) for c in target.columns]).alias(T))
    matched = join_around_null_keys(t, s, tkeys, "left").select(*[col(k) for k in tkeys], S, T)
    fresh = s.join(target.select(*[col(k) for k in tkeys]), tkeys, "left_anti").select(
        *[col(k) for k in tkeys], S, F.lit(None).cast(t.schema[T].dataType).alias(T))
    return matched.unionByName(fresh)


def field(side: str, name: str) -> Column:
    return F.col(f"{side}.{q(name)}")


def present(side: str) -> Column:
    return F.col(side).isNotNull()


def payload_differs(names: Sequence[str], null_safe: bool = True, source_names: Sequence[str] | None = None) -> Column:
    """Over a :func:`pair_by_key` frame: does any payload column differ between the two sides?"""
    source_names = list(source_names or names)
    return rows_differ([field(S, s) for s in source_names], [field(T, t) for t in names], null_safe)


def comparison_columns(source: DataFrame, target: DataFrame, keys: Sequence[str],
                       ignore_columns: Iterable[str] = ()) -> tuple[list[str], list[str]]:
    """Shared payload columns as (target names, matching source names)."""
    tnames = [c for c in shared_columns(source, target) if c in payload_columns(target, keys, ignore_columns)]
    return tnames, resolve(source, tnames)


def classify(source: DataFrame, target: DataFrame, keys: Sequence[str], null_safe: bool = True,
             ignore_columns: Iterable[str] = (), validate: bool = True) -> DataFrame:
    """One row per key of either side: ``change`` is insert, update, delete or same."""
    keys = resolve(target, keys)
    src = collapse_by_key(source, resolve(source, keys), validate)
    tnames, snames = comparison_columns(source, target, keys, ignore_columns)
    j = pair_by_key(src, target, keys)
    change = (F.when(~present(T), "insert").when(~present(S), "delete")
              .when(payload_differs(tnames, null_safe, snames), "update").otherwise("same"))
    return j.select(*[col(k) for k in keys], change.alias("change"))


def detect_updates(source: DataFrame, target: DataFrame, keys: Sequence[str], null_safe: bool = True,
                   ignore_columns: Iterable[str] = ()) -> DataFrame:
    """Source rows (one per key) whose key is in the target with a different payload."""
    src = collapse_by_key(source, resolve(source, keys))
    tnames, snames = comparison_columns(source, target, keys, ignore_columns)
    j = pair_by_key(src, target, keys, "inner")
    return j.filter(payload_differs(tnames, null_safe, snames)).select(
        *[field(S, c).alias(c) for c in source.columns])


def detect_inserts(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows (one per key) whose key the target lacks."""
    skeys = resolve(source, keys)
    src = collapse_by_key(source, skeys)
    tk = target.select(*[col(k).alias(s) for k, s in zip(resolve(target, keys), skeys)])
    return src.join(tk, skeys, "left_anti")


def detect_deletes(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key the source lacks (only the source's key columns are read)."""
    tkeys = resolve(target, keys)
    sk = source.select(*[col(k).alias(t) for k, t in zip(resolve(source, keys), tkeys)])
    return join_around_null_keys(target, sk, tkeys, "left_anti")


def has_deletions(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: does the target hold a key the source lacks? Stops at the first such row."""
    found = detect_deletes(source, target, keys).limit(1)
    return found.agg((F.count(F.lit(1)) > 0).alias("has_deletions"))


def except_changed_rows(source: DataFrame, target: DataFrame) -> DataFrame:
    """Distinct source rows that equal no target row on the shared columns (SQL ``EXCEPT``)."""
    common = shared_columns(source, target)
    s = source.select(*[col(c).alias(c) for c in resolve(source, common)])
    return s.subtract(target.select(*[col(c) for c in common]))


def any_column_differs(source: DataFrame, target: DataFrame, keys: Sequence[str],
                       ignore_columns: Iterable[str] = ()) -> DataFrame:
    """For each key on both sides: ``differs`` is true when any payload column differs."""
    keys = resolve(target, keys)
    src = collapse_by_key(source, resolve(source, keys))
    tnames, snames = comparison_columns(source, target, keys, ignore_columns)
    j = pair_by_key(src, target, keys, "inner")
    return j.select(*[col(k) for k in keys], payload_differs(tnames, True, snames).alias("differs"))


def change_feed(old: DataFrame, new: DataFrame, keys: str | Sequence[str], ignore_columns: Iterable[str] = (),
                change_column: str = "change_type") -> DataFrame:
    """Row changes that turn ``old`` into ``new``, keyed by ``keys``.

    Keys only in ``new`` give an ``insert`` row, keys only in ``old`` a ``delete`` row, and keys
    whose payload differs an ``update_preimage`` (old values) and an ``update_postimage`` (new
    values). Both versions must hold one row per non-NULL key (identical repeats are collapsed);
    rows with a NULL key are compared as a multiset and reported as plain deletes and inserts.
    One join, then one ``inline`` of zero to two rows per key.
    """
    keys = resolve(new, parse_keys(keys))
    old = old.select(*[col(c) for c in resolve(old, new.columns)]).toDF(*new.columns)
    o = collapse_by_key(old.filter(~key_is_null(keys)), keys)
    n = collapse_by_key(new.filter(~key_is_null(keys)), keys)
    names = payload_columns(new, keys, ignore_columns)
    j = pair_by_key(n, o, keys)

    def image(side: str, kind: str) -> Column:
        return F.struct(*[field(side, c).alias(c) for c in new.columns], F.lit(kind).alias(change_column))

    changed = payload_differs(names)
    touched = j.filter(~present(T) | ~present(S) | changed)
    rows = (F.when(~present(T), F.array(image(S, "insert")))
            .when(~present(S), F.array(image(T, "delete")))
            .otherwise(F.array(image(T, "update_preimage"), image(S, "update_postimage"))))
    keyed = touched.select(F.inline(rows))
    # Rows with a NULL key cannot be followed by key: they are compared as a multiset.
    o_null, n_null = old.filter(key_is_null(keys)), new.filter(key_is_null(keys))
    gone = o_null.exceptAll(n_null).withColumn(change_column, F.lit("delete"))
    came = n_null.exceptAll(o_null).withColumn(change_column, F.lit("insert"))
    return keyed.unionByName(gone).unionByName(came)
