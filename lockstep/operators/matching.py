"""Finding the known record behind a row that has lost its key, by how many of its fields agree."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockstep.functions.columns import col
from lockstep.operators.diff import join_around_null_keys


def comparable(value: Column, placeholders: Sequence[str] = ()) -> Column:
    """Text without outer spaces and in lower case; NULL if nothing is left or if it is one of the ``placeholders``."""
    text = F.lower(F.trim(value))
    return F.when(~text.isin("", *placeholders), text)


def match_by_fields(rows: DataFrame, known: DataFrame, key: str, fields: Sequence[str], least: int, placeholders: Sequence[str] = ()) -> DataFrame:
    """``rows`` with ``match_result`` and ``found_<key>``: the key in ``known`` whose record agrees in most ``fields``, in ``least`` at least.

    ``match_result`` is ``found``, ``ambiguous`` if several keys agree in equally many fields, or ``none``. Fields are compared by
    :func:`comparable`; one without a comparable value agrees with nothing. Repeated rows are kept.

    Two records that agree in enough fields share at least one combination of ``least`` or more fields. So ``known`` is reduced to one row per
    combination and its values, with the smallest and the greatest key that has them, and rows look theirs up there. Records are never
    paired one by one, however many of them share an address.
    """
    form = F.array(*[F.coalesce(comparable(col(f), placeholders), F.lit("")) for f in fields])
    filled = lambda values: F.size(F.filter(values, lambda v: v != ""))
    with_form = lambda df: df.withColumn("_form", F.when(filled(form) >= least, form))

    def shared(values: Column) -> Column:
        places = range(len(fields))
        choices = [c for n in range(least, len(fields) + 1) for c in combinations(places, n)]
        part = lambda chosen: F.array(*[values[i] if i in chosen else F.lit("") for i in places])
        return F.explode(F.array_distinct(F.filter(F.array(*[part(c) for c in choices]), lambda p: filled(p) >= least))).alias("_shared")

    holders = with_form(known).filter("_form IS NOT NULL").select(col(key).alias("_key"), shared(F.col("_form")))
    holders = holders.groupBy("_shared").agg(F.min("_key").alias("_low"), F.max("_key").alias("_high"))
    rows_formed = with_form(rows)
    forms = rows_formed.filter("_form IS NOT NULL").select("_form").distinct().select("_form", shared(F.col("_form")))
    agreed = filled(F.col("_shared"))
    best = forms.join(holders, "_shared").groupBy("_form").agg(
        F.min(F.struct((-agreed).alias("n"), F.col("_low").alias("key"))).alias("_first"), F.max(F.struct(agreed.alias("n"), F.col("_high").alias("key"))).alias("_last"))
    found = join_around_null_keys(rows_formed, best, ["_form"], "left")
    one = F.col("_first.key") == F.col("_last.key")
    return found.select(*[col(c) for c in rows.columns], F.when(one, "found").when(~one, "ambiguous").otherwise("none").alias("match_result"),
                        F.when(one, F.col("_first.key")).alias(f"found_{key}"))
