"""Point-in-time joins: each row with the version of its reference data that held at its own time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lockstep.functions.columns import col


def spread_hot_keys(many: DataFrame, few: DataFrame, key: str, share: float = 0.001, least_rows: int = 10_000,
                    ways: int = 32) -> tuple[DataFrame, DataFrame]:
    """Both tables with a ``_way`` column to join on besides ``key``, so that no key's rows of ``many`` all meet in one task.

    A key is hot if it holds more than ``share`` of the rows of ``many`` (and more than ``least_rows``), so there are at most
    1 / ``share`` of them. Their rows are dealt into ``ways`` parts, each of which gets its own copy of the key's rows of ``few``.
    """
    limit = max(least_rows, int(many.count() * share))
    hot = [r[0] for r in many.groupBy(col(key)).count().filter(F.col("count") > limit).select(key).collect() if r[0] is not None]
    if not hot:
        return many.withColumn("_way", F.lit(0)), few.withColumn("_way", F.lit(0))
    is_hot = col(key).isin(hot)
    part = F.pmod(F.xxhash64(*[col(c) for c in many.columns]), F.lit(ways)).cast("int")
    copies = F.explode(F.sequence(F.lit(0), F.when(is_hot, ways - 1).otherwise(0)))
    return many.withColumn("_way", F.when(is_hot, part).otherwise(0)), few.withColumn("_way", copies)


def join_as_of(facts: DataFrame, versions: DataFrame, key: str, order_by: str) -> DataFrame:
    """Every row of ``facts`` and, as the struct ``version``, the latest row of ``versions`` of its key that is not after it.

    Both tables have ``key`` and ``order_by``. Rows whose key is NULL or has no such version get a NULL ``version``. Identical rows of
    ``versions`` count once; two different ones of the same key and time are an error of the caller's, and only the greatest is used.
    Later versions never change the result of earlier facts.
    """
    dated = versions.filter(col(key).isNotNull()).groupBy(col(key), col(order_by).alias("_from")).agg(F.max(F.struct(*[col(c) for c in versions.columns])).alias("version"))
    dated = dated.withColumn("_to", F.lead("_from").over(Window.partitionBy(key).orderBy("_from"))).withColumnRenamed(key, "_key")
    many, few = spread_hot_keys(facts, dated.withColumnRenamed("_key", key), key)
    few = few.withColumnRenamed(key, "_key").withColumnRenamed("_way", "_own_way")
    held = (col(order_by) >= F.col("_from")) & (F.col("_to").isNull() | (col(order_by) < F.col("_to")))
    joined = many.join(few, (col(key) == F.col("_key")) & (F.col("_way") == F.col("_own_way")) & held, "left")
    return joined.select(*[col(c) for c in facts.columns], "version")
