"""Bounded-memory frequent-item search.

:func:`heavy_hitters` finds every value that holds at least ``support`` of a column's rows:

1. Each partition keeps a Misra–Gries summary of at most ``counters`` values while it streams
   its Arrow batches, so a task's memory is bounded by the counter budget, not by the number of
   distinct values. Each summary undercounts a value by at most ``n_p / (counters + 1)``.
2. Summed over partitions, a value with frequency ``f`` keeps an estimate of at least
   ``f - N / (counters + 1)``. Only values whose estimate reaches ``support * N - N/(counters+1)``
   can be heavy, and since estimates never exceed the true counts there are at most
   ``1 / (support - 1/(counters+1))`` such candidates: a proven bound, so the short list is
   brought to the driver and checked against it.
3. One more pass counts the candidates exactly (an ``IN`` filter on that short list and a
   partially aggregated count, so a very hot value is combined map-side) and keeps those at
   ``support``.

The result is exact: every value at or above the support is returned with its true share.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def _misra_gries(counters: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict = {}
        rows = 0
        for pdf in batches:
            values = pdf["value"]
            rows += len(values)
            for v, n in values.dropna().value_counts().items():
                counts[v] = counts.get(v, 0) + int(n)
            if len(counts) > counters:
                cut = sorted(counts.values(), reverse=True)[counters]
                counts = {v: n - cut for v, n in counts.items() if n > cut}
        out = pd.DataFrame({"value": pd.array(list(counts.keys()), dtype="Int64"),
                            "estimate": pd.array(list(counts.values()), dtype="Int64"),
                            "rows": pd.array([0] * len(counts), dtype="Int64")})
        total = pd.DataFrame({"value": pd.array([None], dtype="Int64"), "estimate": pd.array([0], dtype="Int64"),
                              "rows": pd.array([rows], dtype="Int64")})
        yield pd.concat([out, total], ignore_index=True)
    return summarize


SUMMARY_SCHEMA = StructType([StructField("value", LongType()), StructField("estimate", LongType()),
                             StructField("rows", LongType())])


def heavy_hitters(df: DataFrame, column: str, support: float = 0.01, counters: int = 1000) -> DataFrame:
    """Values of an integer ``column`` holding at least ``support`` of all rows, with their share.

    Rows with a NULL value count towards the total but are never reported.
    """
    if not 0 < support < 1:
        raise ValueError("support must lie between 0 and 1")
    if counters + 1 <= 1 / support:
        raise ValueError("counters must exceed 1/support")
    values = df.select(F.col(column).cast("bigint").alias("value"))
    total = values.count()
    if total == 0:
        return df.sparkSession.createDataFrame([], f"{column} bigint, share double")
    summaries = values.mapInPandas(_misra_gries(counters), SUMMARY_SCHEMA)
    merged = summaries.groupBy("value").agg(F.sum("estimate").alias("estimate"))
    floor = support * total - total / (counters + 1)
    bound = math.floor(1 / (support - 1 / (counters + 1)))
    candidates = [r[0] for r in merged.filter(F.col("value").isNotNull() & (F.col("estimate") >= floor))
                  .select("value").collect()]
    if len(candidates) > bound:
        raise AssertionError(f"{len(candidates)} candidates exceed the proven bound {bound}")
    if not candidates:
        return df.sparkSession.createDataFrame([], f"{column} bigint, share double")
    exact = values.filter(F.col("value").isin(candidates)).groupBy("value").count()
    return exact.select(F.col("value").alias(column), (F.col("count") / F.lit(float(total))).alias("share")) \
        .filter(F.col("share") >= support)
