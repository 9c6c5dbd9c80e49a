"""Edge cases of soft and hard sync on tiny keyed tables ``(k int, v string)``."""

import datetime as dt

import pytest

from lockstep.functions.columns import stamp_hard_audit, stamp_soft_audit, utc
from lockstep.operators import sync

T0 = utc(2024, 1, 1)
T1 = utc(2024, 1, 2)
T2 = utc(2024, 1, 3)
SCHEMA = "k int, v string"


def frame(spark, rows, schema=SCHEMA):
    return spark.createDataFrame(rows, schema)


def by_key(df):
    return {r["k"]: r.asDict() for r in df.collect()}


def as_utc(value):
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


def test_partial_batch_gives_the_same_rows_with_and_without_broadcasts(spark):
    """Stage rows with repeated and NULL keys are each archived once."""
    schema = "k int, v string, is_deleted int, row_inserted_time timestamp, row_updated_time timestamp"
    stage = spark.createDataFrame([(k, v, 0, T0, T0) for k, v in [(1, "a"), (2, "b"), (3, "gone"), (3, "gone"), (None, "x")]], schema)
    batch, source = frame(spark, [(2, "new"), (4, "d"), (5, "not in the source")]), frame(spark, [(1, "a"), (2, "new"), (4, "d")])
    results = []
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    for threshold in ("10485760", "-1"):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        rows = sync.hard_sync_frame(batch, stage, "k", T1, key_source=source).select("k", "v", "_dest").collect()
        results.append(sorted((r["_dest"], str(r["k"]), r["v"]) for r in rows))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert results[0] == results[1] == [
        ("archive", "3", "gone"), ("archive", "3", "gone"), ("archive", "5", "not in the source"), ("archive", "None", "x"),
        ("stage", "1", "a"), ("stage", "2", "new"), ("stage", "4", "d")]
