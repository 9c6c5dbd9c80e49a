"""Jobs that look after customer data: rows without a key, edits on two sides, erasure, masked copies and old versions.

Every function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import datetime as _dt
import os
import secrets
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.functions.columns import as_timestamp
from lockstep.functions.masking import mask_id, mask_text
from lockstep.operators.asof import spread_hot_keys
from lockstep.operators.diff import join_around_null_keys
from lockstep.operators.matching import match_by_fields
from lockstep.operators.reconcile import merge_three_ways
from lockstep.plans.claims import CLAIM_KEY, LOAD
from lockstep.plans.common import CUSTOMER_KEY, PLACEHOLDER_EMAIL, RUN_TIME, fresh_table, load
from lockstep.session import run_folder
from lockstep.sources.retention import erase, expire_versions
from lockstep.sources.tables import ExpiredVersionError, VersionedTable, shallow_clone

PERSONAL = ["first_name", "last_name", "email", "phone_number", "address"]
COMPARED = ["first_name", "last_name", "email", "address"]


def match_unkeyed_batch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch rows without a known customer id, each with the one customer that agrees in most of at least three details.

    Rows that found their customer are written as a batch under that customer's id; the others go to a quarantine table.
    """
    batch, customers = load(spark, data_dir, "customer_batch"), load(spark, data_dir, "customer_source")
    unknown = join_around_null_keys(batch, customers.select(CUSTOMER_KEY).distinct(), [CUSTOMER_KEY], "left_anti").select(*batch.columns)
    matches = fresh_table(spark, "match_unkeyed_batch_rows", "matches", match_by_fields(
        unknown, customers, CUSTOMER_KEY, COMPARED, least=3, placeholders=[PLACEHOLDER_EMAIL])).read()
    found, others = matches.filter("match_result = 'found'"), matches.filter("match_result <> 'found'")
    fresh_table(spark, "match_unkeyed_batch_rows", "batch", found.withColumn(CUSTOMER_KEY, F.col("found_customer_id")).select(*batch.columns))
    fresh_table(spark, "match_unkeyed_batch_rows", "quarantine", others.select(*batch.columns, F.col("match_result").alias("reason")))
    return matches


def customer_three_way_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer source with the edits that only the feeds made since the last sync; where both changed a field, the conflict is written for review."""
    merged = fresh_table(spark, "customer_three_way_merge", "merged", merge_three_ways(
        load(spark, data_dir, "customer_source"), load(spark, data_dir, "stage_customer"), load(spark, data_dir, "customer_batch"),
        CUSTOMER_KEY, COMPARED, "timestamp")).read()
    fresh_table(spark, "customer_three_way_merge", "conflicts", merged.select(CUSTOMER_KEY, F.inline("conflicts")))
    return merged.select(CUSTOMER_KEY, *PERSONAL[:4], "address", F.col("conflicts.field").alias("conflicts"))


def erase_deleted_customers(spark: SparkSession, data_dir: str, run_ts: _dt.datetime = RUN_TIME, retention_days: int = 90) -> DataFrame:
    """Erase the personal data of customers deleted at least ``retention_days`` ago from the soft-sync target and the archive, in every version."""
    names = ["customer_target", "stage_customer_deleted_rows"]
    tables = {name: fresh_table(spark, "erase_deleted_customers", name, load(spark, data_dir, name)) for name in names}
    target, archive = (tables[name].read() for name in names)
    deletions = target.filter("is_deleted").select(CUSTOMER_KEY, F.col("updated_time").alias("at")).union(archive.select(CUSTOMER_KEY, "row_updated_time"))
    live = target.filter("NOT is_deleted").select(CUSTOMER_KEY)
    for name in ("customer_source", "stage_customer"):
        live = live.union(load(spark, data_dir, name).select(CUSTOMER_KEY))
    limit = as_timestamp(run_ts - _dt.timedelta(days=retention_days))
    gone = deletions.filter(F.col(CUSTOMER_KEY).isNotNull()).groupBy(CUSTOMER_KEY).agg(F.max("at").alias("at")).filter(F.col("at") <= limit)
    # Written down first: the tables it is worked out from change below.
    gone = fresh_table(spark, "erase_deleted_customers", "erased_keys", gone.join(live, CUSTOMER_KEY, "left_anti").select(CUSTOMER_KEY)).read()
    for table in tables.values():
        erase(table, gone, CUSTOMER_KEY, PERSONAL)
    parts = [tables[name].read().select(F.lit(name).alias("table_name"), CUSTOMER_KEY, *PERSONAL, "timestamp") for name in names]
    return parts[0].union(parts[1])


@lru_cache(maxsize=1)
def masking_secret() -> str:
    """The secret in the environment variable MASKING_SECRET, or else a random one that lasts as long as this process."""
    return os.environ.get("MASKING_SECRET") or secrets.token_hex(32)


def masked_dev_copy(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """Copy customers and the latest claims with personal data masked, and join the two copies: every claim with its masked customer."""
    secret = secret or masking_secret()
    masked_key = mask_id(F.col(CUSTOMER_KEY), CUSTOMER_KEY, secret)
    customers = load(spark, data_dir, "customer_source").distinct().withColumns(
        {CUSTOMER_KEY: masked_key, **{c: mask_text(F.col(c), c, secret) for c in PERSONAL}})
    claims = load(spark, data_dir, "claim_snapshots").filter(F.col(LOAD) == 4).drop("adjuster_note").distinct().withColumn(CUSTOMER_KEY, masked_key)
    root = run_folder(spark, "masked_dev_copy")
    copies = []
    for name, rows in (("customer_source", customers), ("claim_snapshots", claims)):
        copy = VersionedTable(spark, f"{root}/{name}")
        copy.overwrite(rows, {"operation": "masked_copy"})
        copies.append(copy.read())
    many, few = spread_hot_keys(copies[1].select(CLAIM_KEY, "status", "reserve_amount", "paid_amount", CUSTOMER_KEY),
                                copies[0].select(CUSTOMER_KEY, *PERSONAL), CUSTOMER_KEY)
    return many.join(few, [CUSTOMER_KEY, "_way"], "left").select(CLAIM_KEY, "status", "reserve_amount", "paid_amount", CUSTOMER_KEY, *PERSONAL)


def expire_old_versions(spark: SparkSession, data_dir: str, keep: int = 2) -> DataFrame:
    """Write the four claim extracts as versions, clone the second one, remove old versions, and count the rows of each that is left."""
    claims, table = load(spark, data_dir, "claim_snapshots"), fresh_table(spark, "expire_old_versions", "claims")
    for number in range(1, 5):
        table.overwrite(claims.filter(F.col(LOAD) == number), {"operation": "write", "load": number})
    shallow_clone(table, f"{run_folder(spark, 'expire_old_versions')}/clone", version=1)
    expire_versions(table, keep)

    def row(version: int) -> tuple:
        try:
            return version, True, table.read(version).count()
        except ExpiredVersionError:
            return version, False, None
    return spark.createDataFrame([row(v) for v in sorted(table.versions() + table.expired_versions())], "version int, kept boolean, row_count bigint")
