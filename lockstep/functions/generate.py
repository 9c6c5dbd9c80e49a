"""Repeatable synthetic customer data.

Every generated value is a pure function of a seed, a field name and the row id: the first
eight hex digits of ``md5('<seed>:<field>:<id>')`` read as an integer pick an item from a list
or a number from a range. Values therefore do not depend on partitioning, task order or
retries, and the whole table is one ``spark.range`` projection with no Python worker.

A vectorised pandas UDF form of the same rule (:func:`pick_udf`) is offered for callers that
want to plug in their own Python logic; it returns exactly the same values.
"""

from __future__ import annotations

import datetime as _dt
import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockstep.functions.columns import as_timestamp

# Invented word lists for generated customers (ten items each).
FIRST_NAMES = ["Ada", "Bram", "Cleo", "Dario", "Elin", "Femi", "Gus", "Hana", "Ivo", "Juno"]
LAST_NAMES = ["Arden", "Brook", "Calder", "Dunmore", "Ellery", "Fairholm", "Garrow", "Hale", "Iverson", "Jessup"]
STREETS = ["Alder Way", "Birch Ln", "Cobble Rd", "Dove Ct", "Ember St", "Fern Ave", "Gull Row", "Heath Dr",
           "Iris Pl", "Juniper Blvd"]
CITIES = ["Lindmere", "Ostvale", "Brackwater", "Calloway", "Dunharrow", "Eastfold", "Fenwick", "Greyport",
          "Highcombe", "Ivybridge"]
ZIP_CODES = ["10482", "20917", "31356", "42718", "53094", "64251", "75630", "86025", "97413", "08369"]


def draw(seed: int, field: str, id_col: Column) -> Column:
    """A repeatable non-negative integer for (seed, field, id)."""
    text = F.concat(F.lit(f"{seed}:{field}:"), id_col.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def pick(seed: int, field: str, id_col: Column, items: list[str]) -> Column:
    """One item of ``items`` for each id."""
    idx = (F.pmod(draw(seed, field, id_col), F.lit(len(items))) + 1).cast("int")
    return F.element_at(F.array(*[F.lit(i) for i in items]), idx)


def between(seed: int, field: str, id_col: Column, low: int, high: int) -> Column:
    """An integer in [low, high] for each id."""
    return F.lit(low) + F.pmod(draw(seed, field, id_col), F.lit(high - low + 1))


def draw_py(seed: int, field: str, ident: int) -> int:
    """The Python twin of :func:`draw`."""
    return int(hashlib.md5(f"{seed}:{field}:{ident}".encode()).hexdigest()[:8], 16)


def pick_udf(seed: int, field: str, items: list[str]):
    """The same pick as :func:`pick`, as an Arrow-batched pandas UDF.

    The function is self-contained (it only uses ``hashlib`` and its captured values), so it
    travels to Python workers by value and needs no package installed there.
    """
    values = list(items)
    prefix = f"{seed}:{field}:"

    @F.pandas_udf("string")
    def _pick(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: values[int(hashlib.md5(f"{prefix}{int(i)}".encode()).hexdigest()[:8], 16)
                                        % len(values)])

    return _pick


def full_names(id_col: Column, seed: int) -> Column:
    """``'First Last'``; the two parts are drawn independently."""
    return F.concat_ws(" ", pick(seed, "first_name", id_col, FIRST_NAMES),
                       pick(seed, "last_name", id_col, LAST_NAMES))


def addresses(id_col: Column, seed: int) -> Column:
    """``'<100..9999> <street>, <city>, <zip>'`` with each part drawn independently."""
    return F.format_string("%d %s, %s, %s", between(seed, "street_number", id_col, 100, 9999),
                           pick(seed, "street", id_col, STREETS), pick(seed, "city", id_col, CITIES),
                           pick(seed, "zip", id_col, ZIP_CODES))


def phones(id_col: Column, seed: int, per_row: bool = False) -> Column:
    """``'+1-AAA-BBB-CCCC'``; one value for all rows unless ``per_row``."""
    basis = id_col if per_row else F.lit(-1)
    return F.format_string("+1-%d-%d-%d", between(seed, "phone_a", basis, 100, 999),
                           between(seed, "phone_b", basis, 100, 999), between(seed, "phone_c", basis, 1000, 9999))


def split_first(name: Column) -> Column:
    """Text before the first space (the whole name when it has none)."""
    return F.split(name, " ").getItem(0)


def split_second(name: Column) -> Column:
    """Text between the first and second space; NULL for one-word names."""
    return F.get(F.split(name, " "), 1)


def derive_email(first: Column, last: Column) -> Column:
    """``lower(first).lower(last)@lower(last).com``; a NULL part is skipped with its separator."""
    return F.concat_ws("@", F.concat_ws(".", F.lower(first), F.lower(last)), F.concat_ws(".", F.lower(last), F.lit("com")))


def generate_customers(ids: DataFrame, seed: int, load_time: _dt.datetime, id_col: str = "id") -> DataFrame:
    """The seven-column customer table for every id of ``ids``."""
    i = F.col(id_col)
    name = full_names(i, seed)
    first = split_first(name)
    last = split_second(name)
    return ids.select(
        i.cast("int").alias("customer_id"),
        first.alias("first_name"),
        last.alias("last_name"),
        derive_email(first, last).alias("email"),
        phones(i, seed).alias("phone_number"),
        addresses(i, seed).alias("address"),
        as_timestamp(load_time).alias("timestamp"),
    )
