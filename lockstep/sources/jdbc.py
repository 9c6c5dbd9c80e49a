"""Parallel reads from relational databases over JDBC.

A plain ``spark.read.jdbc(url, table)`` reads through one connection into one partition. Here
the caller names a numeric partition column; its bounds come from one small ``min``/``max``
query pushed to the database, and the table is then read as ``num_partitions`` ranges in
parallel. The bounds only shape the ranges: every row is read whatever they are, since the
first and last ranges are open-ended and NULLs go to the first range.

Credentials are taken as arguments (fetch them from your secret store); they are passed as
connection properties and never appear in the returned rows or in anything written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def connection_properties(user: str, password: str, driver: str, **extra: str) -> dict:
    return {"user": user, "password": password, "driver": driver, **extra}


def column_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict) -> tuple:
    """(min, max) of ``column``, computed by the database (one row comes back)."""
    q = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, q, properties=properties).first()
    return row[0], row[1]


def read_ranges(spark: SparkSession, url: str, table: str, properties: dict, column: str,
                num_partitions: int = 8, lower: int | None = None, upper: int | None = None,
                fetch_size: int = 10000) -> DataFrame:
    """Read ``table`` as ``num_partitions`` parallel ranges of the numeric ``column``."""
    if lower is None or upper is None:
        lo, hi = column_bounds(spark, url, table, column, properties)
        lower = lo if lower is None else lower
        upper = hi if upper is None else upper
    if lower is None or upper is None:
        return spark.read.jdbc(url, table, properties=dict(properties, fetchsize=str(fetch_size)))
    parts = max(1, min(num_partitions, int(upper) - int(lower) + 1))
    return spark.read.jdbc(url, table, column=column, lowerBound=int(lower), upperBound=int(upper) + 1,
                           numPartitions=parts, properties=dict(properties, fetchsize=str(fetch_size)))


def land_snapshot(df: DataFrame, table) -> int:
    """Write rows read from a remote database as the next version of a versioned table.

    The remote table is read exactly once, by this write; later work reads the snapshot.
    """
    return table.overwrite(df, {"operation": "jdbc_ingest"})
