"""Row-level DML operators on small made-up tables."""

import pytest
from pyspark.sql import functions as F

from lockstep.functions.columns import utc
from lockstep.operators import dml

T = utc(2024, 1, 2)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_update_where_sees_old_values_and_skips_null_predicate(spark):
    df = spark.createDataFrame([(1, "a", "x"), (2, None, "y"), (3, "c", "z")], "k int, a string, b string")
    out = dml.update_where(df, F.col("a") == "a", {"a": F.col("b"), "b": F.col("a")})
    assert rows(out) == rows(spark.createDataFrame([(1, "x", "a"), (2, None, "y"), (3, "c", "z")], df.schema))


def test_delete_where_keeps_null_predicate_rows(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "b")], "k int, v string")
    assert sorted(r["k"] for r in dml.delete_where(df, "v = 'a'").collect()) == [2, 3]


def test_merge_update_all_takes_nulls_and_skips_null_keys(spark):
    tgt = spark.createDataFrame([(1, "a", 5), (None, "n", 6), (2, "b", 7)], "k int, v string, audit int")
    src = spark.createDataFrame([(1, None), (3, "c")], "k int, v string")
    out = dml.merge_update_all(tgt, src, "k")
    assert rows(out) == rows(spark.createDataFrame([(1, None, 5), (None, "n", 6), (2, "b", 7)], tgt.schema))


def test_merge_delete_ignores_repeated_keys(spark):
    tgt = spark.createDataFrame([(1,), (2,), (3,)], "k int")
    dels = spark.createDataFrame([(2,), (2,), (None,)], "k int")
    assert sorted(r["k"] for r in dml.merge_delete(tgt, dels, "k").collect()) == [1, 3]


def test_latest_per_key_groups_null_keys(spark):
    df = spark.createDataFrame([(1, 1, "old"), (1, 2, "new"), (None, 1, "n1"), (None, 3, "n3")], "k int, t int, v string")
    got = {r["k"]: r["v"] for r in dml.latest_per_key(df, "k", "t").collect()}
    assert got == {1: "new", None: "n3"}


def test_newest_per_key_skips_ambiguous_ties(spark):
    df = spark.createDataFrame([(1, 5, "a"), (1, 5, "b"), (2, 5, "c"), (2, 5, "c"), (2, 1, "z")], "k int, t int, v string")
    got = {r["k"]: r["v"] for r in dml.newest_per_key(df, ["k"], "t", ["k", "t", "v"]).collect()}
    assert got == {2: "c"}


def test_overwrite_merge_schema_rejects_unsafe_casts(spark):
    old = spark.createDataFrame([(1, "a")], "k bigint, v string")
    ok = dml.overwrite_merge_schema(spark, old, spark.createDataFrame([(2, "b", "x")], "k int, v string, extra string"))
    assert ok.columns == ["k", "v", "extra"] and ok.schema["k"].dataType.simpleString() == "bigint"
    with pytest.raises(TypeError):
        dml.overwrite_merge_schema(spark, old, spark.createDataFrame([("2", "b")], "k string, v string"))


def test_insert_values_casts_and_fills_missing_columns(spark):
    table = spark.createDataFrame([(1, "a", None)], "k bigint, v string, ts timestamp")
    out = dml.insert_values(spark, table, ["k", "ts"], [(7, T)])
    assert out.count() == 2 and out.filter("k = 7").first()["v"] is None


def test_append_by_name_drops_unknown_and_nulls_missing(spark):
    table = spark.createDataFrame([(1, "a", "p")], "k bigint, v string, phone string")
    more = spark.createDataFrame([("b", 2, "feed")], "V string, k int, source string")
    out = dml.append_by_name(table, more)
    assert out.columns == ["k", "v", "phone"] and rows(out.filter("k = 2")) == [(2, "b", None)]


def test_general_merge_agrees_with_the_specific_operators(spark, data_root):
    from lockstep.plans.common import load
    d = f"{data_root}/sf0.001"
    tgt, src, stage = load(spark, d, "customer_target"), load(spark, d, "customer_source"), load(spark, d, "stage_customer")
    update_all = dml.merge(tgt, src, "customer_id", matched=[dml.Clause("update")])
    assert rows(update_all) == rows(dml.merge_update_all(tgt, src, "customer_id"))
    tomb = dml.merge(tgt, src, "customer_id", not_matched_by_source=[dml.Clause(
        "update", "target.is_deleted = false AND target.customer_id IS NOT NULL",
        {"updated_time": F.lit(T), "is_deleted": True, "operation": "'deleted'"})])
    assert rows(tomb) == rows(dml.merge_conditional_update(tgt, src, "customer_id", T))
    deleted = dml.merge(stage, src, "customer_id", not_matched_by_source=[dml.Clause("delete")])
    assert rows(deleted) == rows(stage.join(src.select("customer_id"), "customer_id", "left_semi"))


def test_merge_clause_order_and_inserts(spark):
    tgt = spark.createDataFrame([(1, "a", 0), (2, "b", 0), (3, "c", 0)], "k int, v string, n int")
    src = spark.createDataFrame([(1, "x"), (2, "y"), (4, "z"), (4, "z")], "k int, v string")
    out = dml.merge(tgt, src, "k",
                    matched=[dml.Clause("delete", "source.v = 'x'"), dml.Clause("update", None, {"n": "target.n + 1"})],
                    not_matched=[dml.Clause("insert", None, {"k": "source.k", "v": "upper(source.v)"})])
    assert rows(out) == [(2, "b", 1), (3, "c", 0), (4, "Z", None)]
    with pytest.raises(Exception, match="conflicting"):
        dml.merge(tgt, spark.createDataFrame([(1, "p"), (1, "q")], "k int, v string"), "k",
                  matched=[dml.Clause("update")]).collect()


@pytest.mark.parametrize("how", ["left", "left_anti", "left_semi"])
def test_null_key_bypass_equals_the_plain_join(spark, how):
    from lockstep.operators.diff import join_around_null_keys
    left = spark.createDataFrame([(1, "a"), (None, "n1"), (2, "b"), (None, "n2"), (3, "c")], "k int, v string")
    right = spark.createDataFrame([(1, 10), (3, 30), (None, 0)], "k int, w int")
    assert rows(join_around_null_keys(left, right, ["k"], how)) == rows(left.join(right, "k", how))


def test_key_profile_counts_nulls_repeats_and_conflicts(spark):
    from lockstep.operators.keys import key_profile
    # Made-up rows: key 1 repeated identically, key 2 conflicting, two NULL keys, key 3 once.
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (2, "c"), (None, "n"), (None, "n"), (3, None)],
                               "k int, v string")
    assert tuple(key_profile(df, ["k"]).first()) == (7, 2, 2, 1)
    pairs = spark.createDataFrame([(1, 1, "x"), (1, None, "y"), (1, 1, "x"), (2, 1, "z")], "a int, b int, v string")
    assert tuple(key_profile(pairs, ["a", "b"]).first()) == (4, 1, 1, 0)
