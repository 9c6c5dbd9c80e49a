"""Replays, validity intervals, clustering and the frequent-item sketch."""

import random

from pyspark.sql import functions as F

from lockstep.functions.columns import stamp_hard_audit, stamp_soft_audit, utc
from lockstep.operators import graph, history, sketches
from lockstep.plans import claims as plans


def run_time(k):
    return utc(2024, 7, int(k), 2)


def made_up_history(spark):
    # Made-up extracts: key 1 changes at load 2, key 2 vanishes at load 2 and returns at load 3,
    # key 3 appears at load 3 and vanishes at load 4, key 4 never changes.
    rows = [(1, 1, "a"), (2, 1, "b"), (4, 1, "d"), (4, 1, "d"),
            (1, 2, "a2"), (4, 2, "d"),
            (1, 3, "a2"), (2, 3, "b"), (3, 3, "c"), (4, 3, "d"),
            (1, 4, "a2"), (2, 4, "b"), (4, 4, "d")]
    return spark.createDataFrame(rows, "k int, load_id int, v string")


def test_version_history_intervals_never_overlap(spark):
    out = history.version_history(made_up_history(spark), "load_id", ["k"], ["k", "v"], plans.run_time_col)
    got = sorted((r["k"], r["v"], r["valid_from"].day, r["valid_to"].day if r["valid_to"] else None, r["is_current"])
                 for r in out.collect())
    assert got == [(1, "a", 1, 2, False), (1, "a2", 2, None, True), (2, "b", 1, 2, False), (2, "b", 3, None, True),
                   (3, "c", 3, 4, False), (4, "d", 1, None, True)]


def test_as_of_picks_the_latest_counted_load(spark):
    rows = [(1, 1, utc(2024, 7, 1, 1)), (1, 2, utc(2024, 7, 2, 1)), (2, 2, utc(2024, 7, 2, 1)), (2, 2, utc(2024, 7, 2, 1))]
    h = spark.createDataFrame(rows, "k int, load_id int, extracted_at timestamp")
    assert history.as_of(h, "load_id", "extracted_at", utc(2024, 7, 1, 12)).count() == 1
    assert history.as_of(h, "load_id", "extracted_at", utc(2024, 7, 3)).count() == 2
    assert history.as_of(h, "load_id", "extracted_at", utc(2024, 6, 1)).count() == 0


def union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(3)
    # Made-up memberships: 60 entities sharing 25 values, a long chain, and loners.
    members = [(e, f"v{rnd.randrange(25)}") for e in range(60) for _ in range(rnd.randrange(0, 3))]
    members += [(100 + i, f"chain{i}") for i in range(10)] + [(101 + i, f"chain{i}") for i in range(10)]
    members += [(200, None), (201, None)]
    df = spark.createDataFrame(members, "entity bigint, value string")
    got = {r["entity"]: r["component"] for r in graph.connected_components(df).collect()}
    by_value = {}
    for e, v in members:
        if v is not None:
            by_value.setdefault(v, []).append(e)
    pairs = [(g[0], x) for g in by_value.values() for x in g[1:]]
    expected = union_find(pairs, sorted({e for e, _ in members}))
    assert got == expected


def test_placeholder_values_never_link(spark):
    rows = [(i, "shared@x", None) for i in range(5)] + [(10, None, "p1"), (11, None, "p1")]
    df = spark.createDataFrame(rows, "id bigint, email string, phone string")
    m = graph.shared_value_members(df, "id", {"e": F.col("email"), "p": F.col("phone")}, max_holders=4)
    got = {r["entity"]: r["component"] for r in graph.connected_components(m).collect()}
    assert got == {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 10: 10, 11: 10}


def test_heavy_hitters_are_exact_above_the_support(spark):
    rnd = random.Random(5)
    # Made-up skewed column: value 7 holds a third of the rows, value 8 about 2%, the rest is spread out.
    values = [7] * 3000 + [8] * 200 + [rnd.randrange(1000, 50000) for _ in range(5800)] + [None] * 100
    df = spark.createDataFrame([(v,) for v in values], "c bigint").repartition(7)
    got = {r["c"]: r["share"] for r in sketches.heavy_hitters(df, "c", 0.01, counters=200).collect()}
    n = len(values)
    assert set(got) == {7, 8}
    assert abs(got[7] - 3000 / n) < 1e-12 and abs(got[8] - 200 / n) < 1e-12


def test_transitions_count_moves_between_consecutive_loads(spark):
    # Made-up statuses: key 1 moves OPEN->CLOSED at load 2, key 2 skips load 2 (no transition),
    # key 3 repeats a row and moves PENDING->OPEN at load 3.
    rows = [(1, 1, "OPEN"), (1, 2, "CLOSED"), (2, 1, "OPEN"), (2, 3, "CLOSED"),
            (3, 2, "PENDING"), (3, 2, "PENDING"), (3, 3, "OPEN"), (4, 1, None), (4, 2, "OPEN")]
    h = spark.createDataFrame(rows, "k int, load_id int, status string")
    got = sorted(map(tuple, history.transitions(h, "load_id", ["k"], F.col("status"), "status").collect()),
                 key=repr)
    assert got == sorted([(2, "OPEN", "CLOSED", 1), (3, "PENDING", "OPEN", 1), (2, None, "OPEN", 1)], key=repr)


def test_load_profile_rejects_a_load_with_two_different_rows_for_one_key(spark):
    import pytest
    # Made-up extract rows: key 1 appears twice in load 2 with different notes.
    rows = [(1, 1, utc(2024, 7, 1, 1), utc(2024, 6, 1), "a"), (1, 2, utc(2024, 7, 2, 1), utc(2024, 6, 1), "a"),
            (1, 2, utc(2024, 7, 2, 1), utc(2024, 6, 1), "b")]
    h = spark.createDataFrame(rows, "k int, load_id int, extracted_at timestamp, updated_at timestamp, note string")
    with pytest.raises(Exception, match="two different rows"):
        history.load_profile(h, "load_id", ["k"], "extracted_at", "updated_at", ["k", "updated_at", "note"],
                             "note").collect()
    ok = history.load_profile(h.filter("note = 'a'"), "load_id", ["k"], "extracted_at", "updated_at",
                              ["k", "updated_at", "note"], "note")
    assert sorted(map(tuple, ok.collect())) == [(1, 1, 1, 0, 0, 0), (2, 1, 1, 0, 0, 0)]


def test_load_profile_never_shuffles_rows_by_load(spark, capsys):
    # Made-up extracts: key 2 is new in load 2 but was updated before load 1 was taken.
    rows = [(1, 1, 10, 5, "a"), (1, 1, 10, 5, "a"), (1, 2, 20, 5, "a"), (2, 2, 20, 7, None)]
    h = spark.createDataFrame(rows, "k int, load_id int, extracted_at int, updated_at int, note string")
    profile = history.load_profile(h, "load_id", ["k"], "extracted_at", "updated_at", ["k", "updated_at", "note"], "note")
    assert sorted(map(tuple, profile.collect())) == [(1, 2, 1, 1, 0, 0), (2, 2, 2, 0, 1, 1)]
    capsys.readouterr()
    profile.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_comparing_tables_counts_differing_rows_both_ways(spark):
    source = spark.sql("select * from values (1, 'a'), (1, 'a'), (2, null), (3, 'c') as t(k, v)")
    clone = spark.sql("select * from values (1, 'a'), (2, null), (3, 'x'), (4, 'd'), (5, 'e') as t(k, v)")
    assert history.compare_tables(source, clone).collect() == [(True, 4, 5, 2, 3)]
    assert history.compare_tables(source, source.limit(0)).collect() == [(True, 4, 0, 4, 0)]


def test_comparing_tables_of_different_types_sees_microseconds(spark):
    source = spark.sql("select 1 as k, timestamp'2024-01-01 00:00:00.000100' as t")
    same = spark.sql("select 1L as k, timestamp'2024-01-01 00:00:00.000100' as t")
    later = spark.sql("select 1L as k, timestamp'2024-01-01 00:00:00.000600' as t")
    assert history.compare_tables(source, same).collect() == [(False, 1, 1, 0, 0)]
    assert history.compare_tables(source, later).collect() == [(False, 1, 1, 1, 1)]


def test_size_estimates_do_not_grow_with_the_rounds(spark):
    chain = spark.createDataFrame([(i + k, f"v{i}") for i in range(40) for k in (0, 1)], "entity bigint, value string")
    labels = graph.connected_components(chain)
    assert labels.filter("component <> 0").count() == 0
    assert int(labels._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) < 1_000_000
