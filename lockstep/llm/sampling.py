"""Samples of about a given size, chosen by a hash of an id, so that every run draws the same rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_rows(rows: DataFrame, id_column: str, size: int, seed: int) -> DataFrame:
    """About ``size`` of ``rows``, or all if there are fewer, whatever the size of the table. Rows without an id count as one."""
    n = rows.count()
    if n <= size:
        return rows
    spread = F.xxhash64(F.lit(seed), F.col(id_column))  # evenly over all 64-bit numbers
    return rows.filter(spread < F.lit(int(size / n * 2 ** 64) - 2 ** 63))
