"""Matching without keys, three-way merges, masks, erasure and removed versions, on made-up rows worked out by hand."""

import os

import pytest

from lockstep.functions.columns import utc
from lockstep.functions.masking import mask_id, mask_text, permuted
from lockstep.operators.matching import match_by_fields
from lockstep.operators.reconcile import merge_three_ways
from lockstep.plans import governance

PERSON = "id long, first string, last string, email string, street string"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_rows_find_the_record_that_agrees_most(spark):
    known = spark.createDataFrame([
        (1, "Ann", "Lee", "ann@x", "1 Road"), (1, "Ann", "Lee", "ann@x", "1 Road"), (2, "Ann", "Lee", "none@x", "1 Road"),
        (3, "Bo", "Ray", None, "2 Road"), (4, "Bo", "Ray", "", "2 Road"), (5, "Zoë", "Day", "zoe@x", "3 Road")], PERSON)
    lost = spark.createDataFrame([
        (None, " ANN", "lee ", "Ann@X", "1 road"),  # four fields of 1, three of 2
        (None, "Ann", "Lee", None, "1 Road"), (None, "Ann", "Lee", None, "1 Road"),  # three of both, and repeated
        (9, "Bo", "Ray", "bo@x", "2 Road"), (None, "Ann", "Lee", "none@x", "9 Road"),  # a placeholder never agrees
        (None, "Zoe", "Day", "zoe@x", "3 Road"), (None, "Zoe", "Day", "", "3 Road"), (None, None, None, None, None)], PERSON)
    found = match_by_fields(lost, known, "id", ["first", "last", "email", "street"], 3, ["none@x"])
    assert found.columns == [*lost.columns, "match_result", "found_id"]
    assert rows(found.select("first", "email", "match_result", "found_id")) == sorted([
        (" ANN", "Ann@X", "found", 1), ("Ann", None, "ambiguous", None), ("Ann", None, "ambiguous", None), ("Bo", "bo@x", "ambiguous", None),
        ("Ann", "none@x", "none", None), ("Zoe", "zoe@x", "found", 5), ("Zoe", "", "none", None), (None, None, "none", None)], key=repr)
    assert match_by_fields(lost, known.limit(0), "id", ["first", "last", "email"], 3).filter("match_result <> 'none'").isEmpty()


def test_edits_of_either_side_survive_and_both_sides_conflict(spark):
    schema = "id int, name string, mail string, at timestamp"
    day = [utc(2024, 7, d) for d in range(1, 6)]
    base = spark.createDataFrame([(i, "a", "m", day[1]) for i in range(1, 7)], schema)
    source = spark.createDataFrame([
        (1, "a", "s", day[1]), (1, "a", "s", day[1]), (2, "s", "m", day[1]), (3, None, "m", day[1]), (4, "a", "m", day[1]), (5, "a", "m", day[1]),
        (6, "x", "m", day[1]), (7, "n", None, day[1]), (8, "alone", "m", day[1])], schema)
    feed = spark.createDataFrame([
        (1, "f", "m", day[2]), (1, "old", "old", day[1]),  # each side changed another field
        (2, "f", None, day[2]),  # both changed the name
        (3, None, "m", day[2]),  # both changed it alike
        (4, "f", "m", day[1]),  # not later than the base
        (5, "f", "m", day[2]), (5, "g", "m", day[2]),  # contradicts itself
        (6, "a", "m", day[3]),  # left as it was
        (7, "n", "f", day[0]), (None, "f", "f", day[4])], schema)
    merged = merge_three_ways(source, base, feed, "id", ["name", "mail"], "at").drop("at")
    assert [(r.id, r.name, r.mail, [tuple(c) for c in r.conflicts]) for r in merged.orderBy("id").collect()] == [
        (1, "f", "s", []), (2, "s", None, [("name", "a", "s", "f")]), (3, None, "m", []), (4, "a", "m", []), (5, "a", "m", []), (6, "x", "m", []),
        (7, "n", "f", []), (8, "alone", "m", [])]


def test_masks_keep_equality_and_nothing_else(spark):
    ids = [None, 0, 1, 2, 2, 2**63 - 1, -1, -(2**63), 99000001]
    texts = [None, "", "a", "A", "a ", "a", "é", "\x00", "long" * 10_000]
    df = spark.createDataFrame(list(zip(ids, texts)), "id long, text string").repartition(3)
    masks = lambda secret, column="id": {r.id: r.mask for r in df.select("id", mask_id(df.id, column, secret).alias("mask")).collect()}
    one = masks("one")
    assert one[None] is None and len(set(one.values())) == len(set(ids)) and not (set(one.values()) - {None}) & set(ids)
    assert masks("one") == one and not (set(masks("two").values()) | set(masks("one", "other").values()) - {None}) & set(one.values()) - {None}
    masked = df.select("text", mask_text(df.text, "text", "a-secret").alias("mask"))
    found = {r.text: r.mask for r in masked.collect()}
    assert found[None] is None and len(set(found.values())) == len(set(texts))
    assert "a-secret" not in masked._jdf.queryExecution().toString()


def test_the_id_permutation_is_one_to_one():
    weak = lambda data, size: bytes([sum(data) * 7 % 256]) * size  # even with a poor digest
    assert len({permuted(n, weak) for n in range(5000)}) == 5000 and all(0 <= permuted(n, weak) < 2**63 for n in (0, 2**63 - 1))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_the_masked_copy_joins_like_the_real_tables(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    real = spark.read.parquet(f"{path}/claim_snapshots.parquet").filter("load_id = 4").select("claim_id", "status", "reserve_amount", "paid_amount", "customer_id").distinct()
    real = real.join(spark.read.parquet(f"{path}/customer_source.parquet").distinct().drop("timestamp"), "customer_id", "left").toPandas().set_index("claim_id")
    copy = governance.masked_dev_copy(spark, path, "made-up secret").toPandas().set_index("claim_id").loc[real.index]
    assert len(copy) == len(real) and copy[["status", "reserve_amount", "paid_amount"]].equals(real[["status", "reserve_amount", "paid_amount"]])
    for c in ["customer_id", *governance.PERSONAL]:
        pairs = real[[c]].assign(mask=copy[c]).dropna(how="all").drop_duplicates()
        assert pairs.notna().all().all() and pairs[c].is_unique and pairs["mask"].is_unique and not set(pairs[c]) & set(pairs["mask"])
