"""Point-in-time joins, totals from changes, feeds, tables by name and nightly runs, on rows worked out by hand."""

import pytest

from lockstep.functions.columns import stamp_hard_audit, stamp_soft_audit, utc
from lockstep.operators import history
from lockstep.operators.asof import join_as_of, spread_hot_keys
from lockstep.sources.names import NamedTables, UnknownTableError

NIGHT = [utc(2024, 7, d, 2) for d in range(1, 6)]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_each_row_gets_the_version_that_held_then(spark):
    claims = spark.createDataFrame([(1, 7, "a"), (2, 7, "b"), (3, 7, "c"), (4, 7, "d"), (2, 8, "e"), (2, None, "f"), (2, 9, "g")], "load int, customer int, claim string")
    versions = spark.createDataFrame([(7, 2, "old"), (7, 2, "old"), (7, 4, None), (8, 3, "later"), (None, 1, "nobody")], "customer int, load int, name string")
    found = {r.claim: r.version and (r.version.load, r.version.name) for r in join_as_of(claims, versions, "customer", "load").collect()}
    assert found == {"a": None, "b": (2, "old"), "c": (2, "old"), "d": (4, None), "e": None, "f": None, "g": None}


def test_rows_of_a_hot_key_are_dealt_to_many_tasks(spark):
    many = spark.range(0, 1000).selectExpr("id", "if(id < 400, 1, id) as key")
    few = spark.range(0, 1000).selectExpr("id as key", "id * 10 as value")
    left, right = spread_hot_keys(many, few, "key", least_rows=50, ways=8)
    assert left.filter("key = 1").select("_way").distinct().count() == 8 and right.count() == 1007
    assert rows(left.join(right, ["key", "_way"]).select("id", "value")) == rows(many.join(few, "key").select("id", "value"))


def test_sync_by_name_shows_new_versions_and_refuses_unknown_names(spark, scratch):
    tables = NamedTables(spark, scratch)
    people = spark.createDataFrame([(1, "a"), (2, "b")], "id int, name string")
    tables.at("people_now").overwrite(people.filter("id = 2"))
    tables.at("people").overwrite(stamp_hard_audit(people, NIGHT[0]))
    with pytest.raises(UnknownTableError):
        tables.hard_sync("people_then", "people", "id", NIGHT[1])
    with pytest.raises(UnknownTableError):
        tables.hard_sync("people_now", "persons", "id", NIGHT[1])
    assert tables.table("people").latest_version() == 0 and not tables.at("people_deleted_rows").exists()
    tables.hard_sync("people_now", "people", "id", NIGHT[1])
    assert rows(spark.sql("select id from people")) == [(2,)] and rows(spark.sql("select id, is_deleted from people_deleted_rows")) == [(1, 1)]
