"""Shared pieces of the query plans: table loading, fixed run times, run folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lockstep.functions.columns import utc
from lockstep.session import run_folder
from lockstep.sources.tables import VersionedTable

# Fixed times used by the nightly customer jobs and the claim replays (UTC).
LOAD_TIME = utc(2024, 7, 1, 0, 0, 0)
RUN_TIME = utc(2024, 7, 1, 2, 0, 0)
STAMP_TIME = utc(2024, 7, 1, 2, 0, 0, 123999)
CHANGED_SINCE = utc(2024, 6, 15, 0, 0, 0)
PLACEHOLDER_EMAIL = "no-email@placeholder.invalid"
SEED = 42

CUSTOMER_KEY = "customer_id"
CUSTOMER_PAYLOAD = ["first_name", "last_name", "email", "phone_number", "address", "timestamp"]
CUSTOMER_COLUMNS = [CUSTOMER_KEY] + CUSTOMER_PAYLOAD


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def fresh_table(spark: SparkSession, job: str, name: str, df: DataFrame | None = None) -> VersionedTable:
    """A new versioned table for one run of ``job``; ``df`` (if given) becomes version 0."""
    table = VersionedTable(spark, f"{run_folder(spark, job)}/{name}")
    if df is not None:
        table.overwrite(df, {"operation": "land", "source": name}, version=0)
    return table


def landed_table(spark: SparkSession, job: str, name: str, data_dir: str) -> VersionedTable:
    """A new versioned table whose version 0 is the Parquet table ``name`` of ``data_dir``, in place: nothing is copied."""
    table = fresh_table(spark, job, name)
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    table.commit([{"path": path}], spark.read.parquet(path).schema, {"operation": "register", "source": path}, version=0)
    return table
