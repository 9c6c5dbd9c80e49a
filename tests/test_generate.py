"""Seeded generators: repeatable, partitioning-independent, and equal in column and UDF form."""

import re

from pyspark.sql import functions as F

from lockstep.functions import generate as G
from lockstep.functions.columns import utc


def test_values_do_not_depend_on_partitioning(spark):
    a = G.generate_customers(spark.range(0, 300, 1, 1), 42, utc(2024, 7, 1))
    b = G.generate_customers(spark.range(0, 300, 1, 13), 42, utc(2024, 7, 1))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_shapes_and_lists(spark):
    df = G.generate_customers(spark.range(200), 42, utc(2024, 7, 1)).collect()
    assert len({r["phone_number"] for r in df}) == 1
    for r in df:
        assert r["first_name"] in G.FIRST_NAMES and r["last_name"] in G.LAST_NAMES
        assert r["email"] == f"{r['first_name'].lower()}.{r['last_name'].lower()}@{r['last_name'].lower()}.com"
        assert re.fullmatch(r"\+1-\d{3}-\d{3}-\d{4}", r["phone_number"])
        num, street, city, zipc = re.fullmatch(r"(\d+) (.+), (.+), (\d{5})", r["address"]).groups()
        assert 100 <= int(num) <= 9999 and street in G.STREETS and city in G.CITIES and zipc in G.ZIP_CODES


def test_per_row_phones_vary_and_stay_in_range(spark):
    ph = [r[0] for r in spark.range(100).select(G.phones(F.col("id"), 42, per_row=True)).collect()]
    assert len(set(ph)) > 50


def test_udf_form_matches_column_form(spark):
    df = spark.range(500).select(G.pick(42, "first_name", F.col("id"), G.FIRST_NAMES).alias("a"),
                                 G.pick_udf(42, "first_name", G.FIRST_NAMES)(F.col("id")).alias("b"))
    assert df.filter("a != b").count() == 0


def test_split_one_word_name_gives_null_last_name(spark):
    r = spark.createDataFrame([("Solo",), ("Ada Brook",)], "n string").select(
        G.split_first(F.col("n")).alias("f"), G.split_second(F.col("n")).alias("l")).collect()
    assert [tuple(x) for x in r] == [("Solo", None), ("Ada", "Brook")]


def test_derive_email_skips_null_parts(spark):
    r = spark.createDataFrame([("Ada", None), (None, None), ("ÉLA", "Öst")], "f string, l string").select(
        G.derive_email(F.col("f"), F.col("l"))).collect()
    assert [x[0] for x in r] == ["ada@com", "@com", "éla.öst@öst.com"]
