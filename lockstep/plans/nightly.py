"""Nightly jobs over several tables: customers and claims together, tables by name, histories from table versions.

Every function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.functions.columns import stamp_hard_audit, stamp_soft_audit
from lockstep.operators import history, sync
from lockstep.operators.asof import join_as_of
from lockstep.operators.nightly import TableSync, sync_tables
from lockstep.operators.totals import keep_totals
from lockstep.plans.claims import CLAIM_KEY, EXTRACTED, LOAD, load_rows, run_time
from lockstep.plans.common import CUSTOMER_KEY, CUSTOMER_PAYLOAD, RUN_TIME, fresh_table, landed_table, load
from lockstep.session import run_folder
from lockstep.sources.names import NamedTables
from lockstep.sources.tables import broadcast_if_small

LAST_NIGHT = run_time(4)


def claims_with_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every claim of every extract with its customer's details as of that night, or as last known if the customer is gone."""
    claims = load(spark, data_dir, "claim_snapshots").select(LOAD, CLAIM_KEY, "status", "reserve_amount", "paid_amount", CUSTOMER_KEY).distinct()
    details = ["first_name", "last_name", "email", "phone_number", "address"]
    joined = join_as_of(claims, load(spark, data_dir, "customer_extracts").select(CUSTOMER_KEY, LOAD, *details), CUSTOMER_KEY, LOAD)
    known = F.col(f"version.{LOAD}")
    state = F.when(known.isNull(), "unknown").when(known == F.col(LOAD), "live").otherwise("deleted")
    return joined.select(*claims.columns, state.alias("customer_state"), known.alias("customer_load_id"), *[F.col(f"version.{c}") for c in details])


def claims_totals_from_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims, reserves and payments per line of business after each extract, carried on from one to the next by the claims that changed."""
    lines = broadcast_if_small(load(spark, data_dir, "claim_class").select("class_code", "line_of_business"), 1_000_000)
    claims = load(spark, data_dir, "claim_snapshots").select(LOAD, CLAIM_KEY, "class_code", "reserve_amount", "paid_amount").join(lines, "class_code", "left")
    claims = claims.select(LOAD, CLAIM_KEY, F.coalesce("line_of_business", F.lit("unknown")).alias("line_of_business"), "reserve_amount", "paid_amount")
    table = fresh_table(spark, "claims_totals_from_changes", "totals")
    keep_totals(table, claims, LOAD, CLAIM_KEY, "line_of_business", ["reserve_amount", "paid_amount"])
    return table.read().select(LOAD, "line_of_business", F.col("n").alias("claims"), F.col("reserve_amount").cast("double").alias("reserve_total"),
                               F.col("paid_amount").cast("double").alias("paid_total"))


def customer_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer ever staged, live or deleted, read by table name after a hard sync by table name."""
    tables = NamedTables(spark, run_folder(spark, "customer_register"))
    for name in ("customer_source", "stage_customer", "stage_customer_deleted_rows"):
        path = f"{data_dir.rstrip('/')}/{name}.parquet"
        tables.at(name).commit([{"path": path}], spark.read.parquet(path).schema, {"operation": "register", "source": path}, version=0)
    tables.hard_sync("customer_source", "stage_customer", CUSTOMER_KEY, RUN_TIME)
    return spark.sql("""
        WITH latest AS (
            SELECT max_by(struct(*), row_updated_time) AS customer FROM stage_customer_deleted_rows
            WHERE customer_id IS NOT NULL GROUP BY customer_id)
        SELECT * FROM stage_customer
        UNION ALL
        SELECT customer.* FROM latest LEFT ANTI JOIN stage_customer s ON latest.customer.customer_id = s.customer_id""")


def nightly_sync_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard-sync four tables in one run and report per table; a source with bad keys is rejected, the others are synced."""
    extracts, claims = load(spark, data_dir, "customer_extracts"), load(spark, data_dir, "claim_snapshots")
    classes, batch = load(spark, data_dir, "claim_class"), load(spark, data_dir, "customer_batch")
    stage = lambda name, rows: fresh_table(spark, "nightly_sync_tables", name, stamp_hard_audit(rows, run_time(3)))
    last = lambda rows, night: rows.filter(F.col(LOAD) == night).drop(LOAD, EXTRACTED)
    return sync_tables([
        TableSync("customer", last(extracts, 4), stage("customer", last(extracts, 3).distinct()), CUSTOMER_KEY),
        TableSync("claim", last(claims, 4), stage("claim", last(claims, 3).distinct()), CLAIM_KEY),
        TableSync("claim_class", classes, stage("claim_class", classes.limit(0)), "class_code"),
        TableSync("customer_batch", batch, stage("customer_batch", batch.limit(0)), CUSTOMER_KEY),
    ], LAST_NIGHT)


def customer_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every customer with its validity interval, from the versions that four nightly soft syncs wrote."""
    extracts = load(spark, data_dir, "customer_extracts").select(LOAD, CUSTOMER_KEY, *CUSTOMER_PAYLOAD)
    target = fresh_table(spark, "customer_history_scd2", "customer_target", stamp_soft_audit(load_rows(extracts, -1), run_time(1)).limit(0))
    history.replay(target, extracts, LOAD, CUSTOMER_KEY, run_time, "soft")
    return history.history_of_versions(target, [CUSTOMER_KEY]).select(
        CUSTOMER_KEY, *CUSTOMER_PAYLOAD, "operation", "is_deleted", "valid_from", "valid_to", "is_current")


def archive_restore_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring archived customers that claims refer to back into the stage."""
    stage = landed_table(spark, "archive_restore_keys", "stage_customer", data_dir)
    wanted = load(spark, data_dir, "claim_snapshots").select(CUSTOMER_KEY)
    sync.restore_keys(stage, load(spark, data_dir, "stage_customer_deleted_rows"), wanted, CUSTOMER_KEY, LAST_NIGHT)
    return stage.read()
