"""Three-way merges: edits made on two sides since a common state, brought together field by field."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.functions.columns import col
from lockstep.operators.diff import collapse_by_key


def newest_if_clear(feed: DataFrame, key: str, fields: Sequence[str], time_col: str) -> DataFrame:
    """(key, ``_feed``): the fields and time of each key's latest row; keys whose latest rows disagree in a field are left out. NULL keys too."""
    values = [col(f).alias(f) for f in fields]
    latest = feed.filter(col(key).isNotNull()).groupBy(col(key)).agg(
        F.max(F.struct(F.unix_micros(col(time_col)).alias("_at"), *values, col(time_col).alias("_time"))).alias("_feed"),
        F.min(F.struct((-F.unix_micros(col(time_col))).alias("_at"), *values)).alias("_least"))
    same = F.lit(True)
    for f in fields:
        same &= col(f, "_feed").eqNullSafe(col(f, "_least"))
    return latest.filter(same).select(col(key), "_feed")


def merge_three_ways(source: DataFrame, base: DataFrame, feed: DataFrame, key: str, fields: Sequence[str], time_col: str) -> DataFrame:
    """The rows of ``source`` with the edits that only ``feed`` made since ``base``, and ``conflicts``: the fields that both changed differently.

    ``base`` has one row per key; a key it lacks counts as all NULL. A key's feed is its latest row by ``time_col``, if that is clear and later than the base.
    In a conflict the source's value stands. ``conflicts`` lists field, base, source and feed value (as text) by field name, and is empty if there are
    none. Values are compared exactly, NULL being a value like any other. Identical source rows count once; different ones of a key raise.
    """
    state = base.filter(col(key).isNotNull()).select(col(key), F.struct(*[col(f).alias(f) for f in fields], col(time_col).alias("_time")).alias("_base"))
    joined = collapse_by_key(source, [key]).join(state, key, "left").join(newest_if_clear(feed, key, fields, time_col), key, "left")
    has_feed = F.col("_feed").isNotNull() & (F.col("_base._time").isNull() | (F.col("_feed._time") > F.col("_base._time")))
    merged, conflicts = {}, []
    for f in sorted(fields):
        ours, old, theirs = col(f), col(f, "_base"), col(f, "_feed")
        edited = has_feed & ~theirs.eqNullSafe(old)
        merged[f] = F.when(edited & ours.eqNullSafe(old), theirs).otherwise(ours)
        both = edited & ~ours.eqNullSafe(old) & ~ours.eqNullSafe(theirs)
        conflicts.append(F.when(both, F.struct(F.lit(f).alias("field"), *[v.cast("string").alias(n) for n, v in (("base", old), ("source", ours), ("feed", theirs))])))
    return joined.select(*[merged.get(c, col(c)).alias(c) for c in source.columns], F.filter(F.array(*conflicts), lambda c: c.isNotNull()).alias("conflicts"))
