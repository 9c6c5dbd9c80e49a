"""Soft and hard sync against a plain Python model, on random small tables."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lockstep.functions.columns import stamp_hard_audit, stamp_soft_audit, utc
from lockstep.operators import sync

T0, T1 = utc(2024, 1, 1), utc(2024, 1, 2)
keys = st.integers(min_value=0, max_value=7)
values = st.sampled_from([None, "a", "b", " a", "A"])
tables = st.dictionaries(keys, st.tuples(values, st.booleans()), max_size=8)
sources = st.dictionaries(keys, values, max_size=8)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def soft_model(target, source):
    out = {}
    for k in set(target) | set(source):
        if k not in target:
            out[k] = (source[k], "inserted", False, T1)
        elif k not in source:
            v, tomb = target[k]
            out[k] = (v, "deleted", True, T1) if not tomb else (v, "deleted", True, T0)
        else:
            v, tomb = target[k]
            if tomb or v != source[k]:
                out[k] = (source[k], "updated", False, T1)
            else:
                out[k] = (v, "inserted", False, T0)
    return out


@SETTINGS
@given(target=tables, source=sources)
def test_soft_sync_matches_the_model(spark, target, source):
    rows = [(k, v) for k, (v, _) in target.items()]
    t = stamp_soft_audit(spark.createDataFrame(rows, "k int, v string"), T0)
    tombs = [k for k, (_, tomb) in target.items() if tomb]
    if tombs:
        hit = F.col("k").isin(tombs)
        t = t.select("k", "v", "inserted_time", "updated_time",
                     F.when(hit, "deleted").otherwise(F.col("operation")).alias("operation"),
                     F.when(hit, True).otherwise(F.col("is_deleted")).alias("is_deleted"))
    s = spark.createDataFrame(list(source.items()), "k int, v string")
    got = {r["k"]: (r["v"], r["operation"], r["is_deleted"], r["updated_time"].replace(tzinfo=T0.tzinfo))
           for r in sync.soft_sync_frame(s, t, "k", T1).collect()}
    assert got == soft_model(target, source)
    live = {k: v for k, (v, op, tomb, _) in got.items() if not tomb}
    assert live == source


@SETTINGS
@given(target=st.dictionaries(keys, values, max_size=8), source=sources)
def test_hard_sync_leaves_exactly_the_source(spark, target, source):
    t = stamp_hard_audit(spark.createDataFrame(list(target.items()), "k int, v string"), T0)
    s = spark.createDataFrame(list(source.items()), "k int, v string")
    out = sync.hard_sync_frame(s, t, "k", T1).collect()
    stage = {r["k"]: r["v"] for r in out if r["_dest"] == "stage"}
    archived = {r["k"]: r["v"] for r in out if r["_dest"] == "archive"}
    assert stage == source
    assert archived == {k: v for k, v in target.items() if k not in source}
    for r in out:
        if r["_dest"] == "stage":
            changed = r["k"] not in target or target[r["k"]] != source[r["k"]]
            assert (r["row_updated_time"].replace(tzinfo=T1.tzinfo) == T1) == changed
            assert (r["row_inserted_time"].replace(tzinfo=T1.tzinfo) == T1) == (r["k"] not in target)
