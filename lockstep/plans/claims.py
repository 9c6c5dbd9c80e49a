"""Claims jobs over four daily full extracts (``claim_snapshots``).

Replays of the extracts into hard- and soft-synced tables, change feeds, point-in-time and
validity-interval views, restores and clones of the claims table, extract profiling, and
approximate and exact summaries of the latest extract. Every function takes
``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lockstep.functions.columns import parse_keys, stamp_hard_audit, stamp_soft_audit, utc
from lockstep.operators import diff, graph, history, sketches, sync
from lockstep.plans.common import fresh_table, load
from lockstep.sources import tables

LOAD = "load_id"
EXTRACTED = "extracted_at"
CLAIM_KEY = "claim_id"
NATURAL_KEY = "source_system, claim_number"
AS_OF_TIME = utc(2024, 7, 2, 12, 0, 0)
HEAVY_SUPPORT = 0.01


def run_time(load_id: int):
    """Load k is synced at 02:00 UTC on 2024-07-0k."""
    return utc(2024, 7, int(load_id), 2, 0, 0)


def run_time_col(load_id: Column) -> Column:
    return F.make_timestamp(F.lit(2024), F.lit(7), load_id.cast("int"), F.lit(2), F.lit(0), F.lit(0),
                            F.lit("UTC"))


def claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "claim_snapshots")


def payload_columns(df: DataFrame) -> list[str]:
    """Every claim column except the load number and the extraction time."""
    return history.payload_of(df, [LOAD, EXTRACTED])


def load_rows(df: DataFrame, load_id: int) -> DataFrame:
    """One extract's claim columns (without load number and extraction time)."""
    return df.filter(F.col(LOAD) == load_id).select(*payload_columns(df))


def _empty_stage(spark: SparkSession, df: DataFrame, job: str, mode: str) -> tables.VersionedTable:
    empty = load_rows(df, -1)
    if mode == "hard":
        empty = stamp_hard_audit(empty, run_time(1))
    else:
        empty = stamp_soft_audit(empty, run_time(1))
    return fresh_table(spark, job, "claims_stage", empty.limit(0))


def _hard_replay(spark: SparkSession, data_dir: str, job: str):
    df = claims(spark, data_dir)
    stage = _empty_stage(spark, df, job, "hard")
    history.replay(stage, df, LOAD, CLAIM_KEY, run_time, "hard", exclude=[EXTRACTED])
    return stage


def claims_hard_sync_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hard-sync stage after replaying every extract in load order."""
    return _hard_replay(spark, data_dir, "claims_hard_sync_replay").read()


def claims_archive_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deleted-rows archive the replay leaves behind."""
    stage = _hard_replay(spark, data_dir, "claims_archive_replay")
    return sync.archive_table_for(stage).read()


def claims_soft_sync_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The soft-sync target (with tombstones) after replaying every extract."""
    df = claims(spark, data_dir)
    target = _empty_stage(spark, df, "claims_soft_sync_replay", "soft")
    history.replay(target, df, LOAD, CLAIM_KEY, run_time, "soft", exclude=[EXTRACTED])
    return target.read()


def claims_composite_key_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load 2 hard-synced onto a stage seeded from load 1, keyed on the natural key string."""
    df = claims(spark, data_dir)
    seed = stamp_hard_audit(load_rows(df, 1).distinct(), run_time(1))
    stage = fresh_table(spark, "claims_composite_key_sync", "claims_stage", seed)
    sync.run_hard_sync(stage, load_rows(df, 2), parse_keys(NATURAL_KEY), run_time(2))
    return stage.read()


def claims_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-level changes from load 1 to load 2."""
    df = claims(spark, data_dir)
    return diff.change_feed(load_rows(df, 1), load_rows(df, 2), [CLAIM_KEY])


def _versions_per_load(spark: SparkSession, data_dir: str, job: str) -> tables.VersionedTable:
    """The claims table written as one version per extract (version k-1 holds load k)."""
    df = claims(spark, data_dir)
    table = tables.VersionedTable(spark, f"{fresh_table(spark, job, 'claims').root}")
    for k in history.load_numbers(df, LOAD):
        table.overwrite(df.filter(F.col(LOAD) == k), {"operation": "load", "load": k})
    return table


def claims_restore_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the per-load claims table to the version of load 2."""
    table = _versions_per_load(spark, data_dir, "claims_restore_load")
    tables.restore(table, 1)
    return table.read()


def claims_as_of_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims as they stood at a point in time, from the extract history."""
    return history.as_of(claims(spark, data_dir), LOAD, EXTRACTED, AS_OF_TIME)


def claims_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each claim's distinct versions across the loads, with validity intervals."""
    df = claims(spark, data_dir)
    return history.version_history(df, LOAD, [CLAIM_KEY], payload_columns(df), run_time_col)


def _current_claims_table(spark: SparkSession, data_dir: str, job: str) -> tables.VersionedTable:
    """The claims table as of the latest extract."""
    df, table = claims(spark, data_dir), fresh_table(spark, job, "claims")
    for k in history.load_numbers(df, LOAD)[-1:]:
        table.overwrite(df.filter(F.col(LOAD) == k), {"operation": "load", "load": k})
    return table


def claims_deep_clone(spark: SparkSession, data_dir: str) -> DataFrame:
    """An independent copy of the current claims table at its own location."""
    source = _current_claims_table(spark, data_dir, "claims_deep_clone")
    return tables.deep_clone(source, f"{source.root}_clone").read()


def claims_shallow_clone(spark: SparkSession, data_dir: str) -> DataFrame:
    """A zero-copy clone of the current claims table at its own location."""
    source = _current_claims_table(spark, data_dir, "claims_shallow_clone")
    return tables.shallow_clone(source, f"{source.root}_shallow").read()


def claims_verify_clone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema and row differences between the current claims table and its deep clone."""
    source = _current_claims_table(spark, data_dir, "claims_verify_clone")
    clone = tables.deep_clone(source, f"{source.root}_clone")
    return history.compare_tables(source.read(), clone.read())


def claims_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-extract checks before syncing: counts, repeats, late changes, NULL notes."""
    df = claims(spark, data_dir)
    return history.load_profile(df, LOAD, [CLAIM_KEY], EXTRACTED, "updated_at", payload_columns(df),
                                "adjuster_note")


def claim_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract, how many claims moved between statuses (upper-cased, trimmed) since the previous one."""
    df = claims(spark, data_dir)
    out = history.transitions(df, LOAD, [CLAIM_KEY], F.upper(F.trim(F.col("status"))), "status")
    return out.withColumnRenamed("keys", "claims")


def _latest(df: DataFrame) -> DataFrame:
    latest = df.agg(F.max(LOAD)).first()[0]
    return df.filter(F.col(LOAD) == latest)


def claims_orphan_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims of the latest load whose class code is missing from the classification table."""
    latest = _latest(claims(spark, data_dir)).select(CLAIM_KEY, "class_code").distinct()
    classes = load(spark, data_dir, "claim_class").select("class_code")
    return latest.join(tables.broadcast_if_small(classes, 1_000_000), "class_code", "left_anti") \
        .select(CLAIM_KEY, "class_code")


def approx_distinct_customers_per_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per extract (1% relative standard error)."""
    df = claims(spark, data_dir)
    return df.groupBy(LOAD).agg(F.approx_count_distinct("customer_id", 0.01).cast("double")
                                .alias("distinct_customers"))


def approx_paid_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of paid amount per class in the latest extract."""
    latest = _latest(claims(spark, data_dir)).dropDuplicates([CLAIM_KEY])
    q = F.percentile_approx("paid_amount", [0.5, 0.95], 10000)
    return latest.groupBy("class_code").agg(q.alias("_q")).select(
        "class_code", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def top_claim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten customers with the most open or pending claims in the latest extract."""
    latest = _latest(claims(spark, data_dir)).dropDuplicates([CLAIM_KEY])
    open_claims = latest.filter(F.upper(F.trim("status")).isin("OPEN", "PENDING"))
    counts = open_claims.groupBy("customer_id").agg(F.count(F.lit(1)).alias("claims"))
    top = counts.orderBy(F.desc("claims"), F.asc("customer_id")).limit(10)
    w = Window.orderBy(F.desc("claims"), F.asc("customer_id"))
    return top.select(F.row_number().over(w).alias("rank"), "customer_id", "claims")


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers holding at least 1% of all claim rows, found in bounded memory."""
    return sketches.heavy_hitters(claims(spark, data_dir), "customer_id", HEAVY_SUPPORT)


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers linked, transitively, by a shared normalized e-mail or phone number."""
    src = load(spark, data_dir, "customer_source")
    members = graph.shared_value_members(
        src, "customer_id", {"email": F.lower(F.trim(F.col("email"))), "phone": F.col("phone_number")},
        max_holders=50)
    comps = graph.connected_components(members, "entity", "value")
    return comps.select(F.col("entity").alias("customer_id"), F.col("component").alias("cluster_id"))
