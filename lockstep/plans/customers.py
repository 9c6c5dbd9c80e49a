"""Nightly customer jobs: syncs, DML, detection reports and table housekeeping.

Every function takes ``(spark, data_dir)``, reads the customer tables from ``data_dir`` and
returns the job's result as a DataFrame. Jobs that change a table land their inputs as versioned
tables in a fresh folder under ``spark.checkpoint.dir`` and return the version they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from lockstep.functions import columns as C
from lockstep.functions import generate as G
from lockstep.operators import diff, dml, keys as K, sync
from lockstep.plans.common import (
    CHANGED_SINCE, CUSTOMER_COLUMNS, CUSTOMER_KEY, CUSTOMER_PAYLOAD, LOAD_TIME, PLACEHOLDER_EMAIL, RUN_TIME,
    SEED, STAMP_TIME, fresh_table, landed_table, load,
)
from lockstep.sources import files, tables


# -- reads and projections ----------------------------------------------------------------------

def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of the stage table (landed as its only version)."""
    stage = landed_table(spark, "table_scan", "stage_customer", data_dir)
    return stage.read()


def sql_over_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL over an in-memory batch without registering a permanent name: rows per feed."""
    batch = load(spark, data_dir, "customer_batch")
    return spark.sql(
        "SELECT source_system, count(*) AS rows, count(DISTINCT customer_id) AS distinct_keys "
        "FROM {batch} GROUP BY source_system", batch=batch)


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact view: id, full name (NULL parts skipped), e-mail and whether a phone is known."""
    src = load(spark, data_dir, "customer_source")
    return src.select("customer_id", F.concat_ws(" ", "first_name", "last_name").alias("full_name"),
                      "email", F.col("phone_number").isNotNull().alias("has_phone"))


def filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contactable live customers: three-valued predicate, NULL drops the row."""
    tgt = load(spark, data_dir, "customer_target")
    pred = F.col("operation").isin("inserted", "updated") & (
        (F.col("email") != PLACEHOLDER_EMAIL) | (F.col("phone_number") >= "+1-500"))
    return tgt.filter(pred)


def changed_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target rows touched at or after a time, tombstones and NULL keys included."""
    tgt = load(spark, data_dir, "customer_target")
    return tgt.filter(F.col("updated_time") >= C.as_timestamp(CHANGED_SINCE))


def stamp_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Soft-sync insert audit columns on batch rows, one microsecond-exact run time."""
    return C.stamp_soft_audit(load(spark, data_dir, "customer_batch"), STAMP_TIME)


def run_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current time captured once and stamped on every batch row."""
    ts = C.resolve_run_ts(spark, None)
    return load(spark, data_dir, "customer_batch").select("customer_id", C.as_timestamp(ts).alias("run_ts"))


def derive_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conventional e-mail address from the stored names."""
    src = load(spark, data_dir, "customer_source").select("customer_id", "first_name", "last_name").distinct()
    return src.select("customer_id", G.derive_email(F.col("first_name"), F.col("last_name")).alias("derived_email"))


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key to int (out-of-range ids fail the job) and the time to text and back."""
    src = load(spark, data_dir, "customer_source").distinct()
    text = C.utc_text(F.col("timestamp"), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return src.select(K.checked_int(F.col("customer_id")).alias("customer_id"), text.alias("ts_text"),
                      K.utc_text_to_timestamp(text).alias("ts_back"))


def format_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update times as millisecond, second and compact UTC text (truncated, never rounded)."""
    tgt = load(spark, data_dir, "customer_target").filter(F.col("customer_id").isNotNull())
    u = F.col("updated_time")
    return tgt.select("customer_id", C.utc_text(u, "yyyy-MM-dd HH:mm:ss.SSS").alias("updated_ms"),
                      C.utc_text(u, "yyyy-MM-dd HH:mm:ss").alias("updated_s"),
                      C.utc_text(u, "yyyyMMddHHmmss").alias("updated_compact"))


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest batch row per customer key (NULL keys form one group)."""
    return dml.latest_per_key(load(spark, data_dir, "customer_batch"), CUSTOMER_KEY, "timestamp")


def align_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch projected onto the stage's shared payload columns, in stage order."""
    return C.align_columns(load(spark, data_dir, "customer_batch"), load(spark, data_dir, "stage_customer"))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns added, missing and shared between the batch and the stage payload."""
    batch = load(spark, data_dir, "customer_batch")
    stage = load(spark, data_dir, "stage_customer")
    rows = C.schema_drift(batch.schema, stage.schema, exclude=C.HARD_AUDIT)
    schema = StructType([StructField("column_name", StringType()), StructField("status", StringType()),
                         StructField("source_type", StringType()), StructField("target_type", StringType())])
    return spark.createDataFrame(rows, schema)


# -- detection ---------------------------------------------------------------------------------

def _source_stage(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "customer_source"), load(spark, data_dir, "stage_customer")


def any_column_differs(spark: SparkSession, data_dir: str) -> DataFrame:
    src, stage = _source_stage(spark, data_dir)
    return diff.any_column_differs(src, stage, [CUSTOMER_KEY])


def detect_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    src, stage = _source_stage(spark, data_dir)
    return diff.detect_updates(src, stage, [CUSTOMER_KEY])


def detect_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    src, stage = _source_stage(spark, data_dir)
    return diff.detect_inserts(src, stage, [CUSTOMER_KEY])


def detect_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    src, stage = _source_stage(spark, data_dir)
    return diff.detect_deletes(src, stage, [CUSTOMER_KEY])


def except_changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    src, stage = _source_stage(spark, data_dir)
    return diff.except_changed_rows(src, stage)


def classify_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    src, stage = _source_stage(spark, data_dir)
    return diff.classify(src, stage, [CUSTOMER_KEY])


def has_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    src, stage = _source_stage(spark, data_dir)
    return diff.has_deletions(src, stage, [CUSTOMER_KEY])


def change_feed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes that turn the stage payload into the current source snapshot."""
    src, stage = _source_stage(spark, data_dir)
    return diff.change_feed(stage.select(*CUSTOMER_COLUMNS), src.select(*CUSTOMER_COLUMNS), [CUSTOMER_KEY])


def validate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL, repeated and conflicting keys of every sync input, one row per table."""
    inputs = [(name, load(spark, data_dir, name), [CUSTOMER_KEY])
              for name in ("customer_source", "customer_target", "stage_customer", "customer_batch")]
    inputs.append(("claim_snapshots", load(spark, data_dir, "claim_snapshots"), ["load_id", "claim_id"]))
    return K.key_report(inputs)


# -- seeds and syncs ---------------------------------------------------------------------------

def seed_soft_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version 0 of a new soft-sync target: the source as it is plus insert audit values."""
    seeded = C.stamp_soft_audit(load(spark, data_dir, "customer_source"), LOAD_TIME)
    target = fresh_table(spark, "seed_soft_target", "customer_target")
    target.overwrite(seeded, {"operation": "seed"}, version=0)
    return target.read(0)


def seed_hard_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version 0 of a new hard-sync stage plus its empty deleted-rows archive."""
    seeded = C.stamp_hard_audit(load(spark, data_dir, "customer_source"), LOAD_TIME)
    stage = fresh_table(spark, "seed_hard_target", "stage_customer")
    stage.overwrite(seeded, {"operation": "seed"}, version=0)
    sync.archive_table_for(stage).create_if_missing(stage.schema(0))
    return stage.read(0)


def _soft_synced(spark: SparkSession, data_dir: str, job: str):
    target = landed_table(spark, job, "customer_target", data_dir)
    result = sync.run_soft_sync(target, load(spark, data_dir, "customer_source"), CUSTOMER_KEY, RUN_TIME)
    return target, result


def soft_sync_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Soft-sync the source into the target at one run time; the new target version."""
    target, _ = _soft_synced(spark, data_dir, "soft_sync_customers")
    return target.read()


def soft_sync_changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load notebook end to end: sync, then report the rows this run touched."""
    target, result = _soft_synced(spark, data_dir, "soft_sync_changed_rows")
    return target.read().filter(F.col("updated_time") >= C.as_timestamp(result.run_ts))


def current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live payload of the soft-synced customer table."""
    target, _ = _soft_synced(spark, data_dir, "current_customers")
    live = target.read().filter(~F.col("is_deleted") & F.col(CUSTOMER_KEY).isNotNull())
    # A target with repeated keys keeps one row per repeat; after the sync they all carry the
    # source payload, so distinct rows are one per key.
    return live.select(*CUSTOMER_COLUMNS).distinct()


def _hard_synced(spark: SparkSession, data_dir: str, job: str):
    stage = landed_table(spark, job, "stage_customer", data_dir)
    archive = sync.archive_table_for(stage)
    archive.overwrite(load(spark, data_dir, "stage_customer_deleted_rows"), {"operation": "land"}, version=0)
    result = sync.run_hard_sync(stage, load(spark, data_dir, "customer_source"), CUSTOMER_KEY, RUN_TIME)
    return stage, archive, result


def hard_sync_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard-sync the source into the stage: upsert, archive and remove vanished keys."""
    stage, _, _ = _hard_synced(spark, data_dir, "hard_sync_customers")
    return stage.read()


def hard_sync_archived_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows the hard sync removed, as appended to the archive in that run."""
    stage, _, result = _hard_synced(spark, data_dir, "hard_sync_archived_rows")
    return sync.archived_in(stage, result.version)


def _batch_upsert(spark: SparkSession, data_dir: str, job: str):
    stage = landed_table(spark, job, "stage_customer", data_dir)
    archive = sync.archive_table_for(stage)
    archive.overwrite(load(spark, data_dir, "stage_customer_deleted_rows"), {"operation": "land"}, version=0)
    quarantine = tables.VersionedTable(spark, f"{stage.root}_quarantine")
    result = K.apply_partial_batch(stage, load(spark, data_dir, "customer_batch"),
                                   load(spark, data_dir, "customer_source"), CUSTOMER_KEY, RUN_TIME,
                                   quarantine=quarantine, archive=archive)
    return stage, quarantine, result


def batch_upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the partial batch; deletions come from the full source; bad rows quarantined."""
    stage, _, _ = _batch_upsert(spark, data_dir, "batch_upsert_customers")
    return stage.read()


def batch_quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch rows set aside by the partial-batch upsert, with the reason."""
    _, quarantined = K.split_batch(load(spark, data_dir, "customer_batch"), load(spark, data_dir, "stage_customer"), CUSTOMER_KEY)
    return fresh_table(spark, "batch_quarantine_rows", "quarantine", quarantined).read()


def sync_run_report(spark: SparkSession, data_dir: str, key_string: str = " customer_id ") -> DataFrame:
    """Run the soft and the hard sync with a comma-separated key string; report the counts."""
    src = load(spark, data_dir, "customer_source")
    tgt_df = load(spark, data_dir, "customer_target")
    stage_df = load(spark, data_dir, "stage_customer")
    keys = C.parse_keys(key_string)
    for frame in (src, tgt_df, stage_df):
        C.resolve(frame, keys)
    target = fresh_table(spark, "sync_run_report", "customer_target", tgt_df)
    stage = fresh_table(spark, "sync_run_report", "stage_customer", stage_df)
    soft = sync.run_soft_sync(target, src, keys, RUN_TIME)
    hard = sync.run_hard_sync(stage, src, keys, RUN_TIME)
    rows = [sync.report_row("soft", soft), sync.report_row("hard", hard)]
    return spark.createDataFrame(rows, sync.REPORT_SCHEMA)


def stage_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The row changes the nightly hard sync made to the stage, read from its version log."""
    stage, _, result = _hard_synced(spark, data_dir, "stage_change_feed")
    return tables.table_changes(stage, CUSTOMER_KEY, result.version - 1, result.version)


def restore_target_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undo a soft sync by restoring the version before it; later versions stay readable."""
    target, _ = _soft_synced(spark, data_dir, "restore_target_version")
    tables.restore(target, 0)
    return target.read()


def sync_into_clone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard-sync into a zero-copy clone of the stage; the original table is left alone."""
    stage = landed_table(spark, "sync_into_clone", "stage_customer", data_dir)
    sync.archive_table_for(stage).overwrite(load(spark, data_dir, "stage_customer_deleted_rows"),
                                            {"operation": "land"}, version=0)
    clone = tables.shallow_clone(stage, f"{stage.root}_test_clone")
    clone_archive = tables.VersionedTable(spark, f"{clone.root}/deleted_rows")
    sync.run_hard_sync(clone, load(spark, data_dir, "customer_source"), CUSTOMER_KEY, RUN_TIME,
                       archive=clone_archive)
    return clone.read()


# -- DML ---------------------------------------------------------------------------------------

def update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clear the placeholder e-mail address, written as the table's next version."""
    table = landed_table(spark, "update_where", "customer_source", data_dir)
    table.overwrite(dml.update_where(table.read(), F.col("email") == PLACEHOLDER_EMAIL, {"email": None}),
                    {"operation": "update"})
    return table.read()


def delete_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete customers carrying the placeholder address (NULL e-mail keeps the row)."""
    table = landed_table(spark, "delete_where", "customer_source", data_dir)
    table.overwrite(dml.delete_where(table.read(), F.col("email") == PLACEHOLDER_EMAIL), {"operation": "delete"})
    return table.read()


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and changed source rows into the stage, without deletions."""
    stage = landed_table(spark, "merge_upsert", "stage_customer", data_dir)
    stage.overwrite(dml.merge_upsert(stage.read(), load(spark, data_dir, "customer_source"), CUSTOMER_KEY,
                                     RUN_TIME), {"operation": "merge"})
    return stage.read()


def merge_update_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched target rows take every source payload column, by name."""
    return dml.merge_update_all(load(spark, data_dir, "customer_target"), load(spark, data_dir, "customer_source"),
                                CUSTOMER_KEY)


def merge_insert_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source keys missing from the target are inserted with insert audit values."""
    return dml.merge_insert_only(load(spark, data_dir, "customer_target"), load(spark, data_dir, "customer_source"),
                                 CUSTOMER_KEY, RUN_TIME)


def merge_conditional_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tombstone live target rows whose key vanished from the source."""
    return dml.merge_conditional_update(load(spark, data_dir, "customer_target"),
                                        load(spark, data_dir, "customer_source"), CUSTOMER_KEY, RUN_TIME)


def merge_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stage rows matched by key in a source of deleted rows."""
    src, stage = _source_stage(spark, data_dir)
    deletions = diff.detect_deletes(src, stage, [CUSTOMER_KEY])
    return dml.merge_delete(stage, deletions, CUSTOMER_KEY)


def merge_newer_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the batch where newer by timestamp, written as the stage's next version."""
    stage = landed_table(spark, "merge_newer_only", "stage_customer", data_dir)
    stage.overwrite(dml.merge_newer_only(stage.read(), load(spark, data_dir, "customer_batch"), CUSTOMER_KEY,
                                         "timestamp", RUN_TIME), {"operation": "merge_newer"})
    return stage.read()


def append_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch rows appended to the source table by column name, as its next version."""
    table = landed_table(spark, "append_by_name", "customer_source", data_dir)
    table.overwrite(dml.append_by_name(table.read(), load(spark, data_dir, "customer_batch")), {"operation": "append"})
    return table.read()


def overwrite_merge_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the table's rows with the batch, adding its new columns."""
    table = landed_table(spark, "overwrite_merge_schema", "customer_source", data_dir)
    merged = dml.overwrite_merge_schema(spark, table.read(), load(spark, data_dir, "customer_batch"))
    table.overwrite(merged, {"operation": "overwrite", "merge_schema": True})
    return table.read()


def create_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the customer table at an empty location, and again where it exists: the second call changes nothing."""
    existing = landed_table(spark, "create_table", "customer_source", data_dir)
    tables.create_table(spark, f"{existing.root}_new", CUSTOMER_SCHEMA)
    return tables.create_table(spark, existing.root, CUSTOMER_SCHEMA).read()


CUSTOMER_SCHEMA = StructType([StructField("customer_id", LongType())]
                             + [StructField(c, StringType()) for c in CUSTOMER_PAYLOAD[:-1]]
                             + [StructField("timestamp", TimestampType())])


# -- archive housekeeping ----------------------------------------------------------------------

def archive_deleted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append rows that vanished from the source to the archive (twice: the retry adds nothing)."""
    src, stage_df = _source_stage(spark, data_dir)
    stage = fresh_table(spark, "archive_deleted_rows", "stage_customer", stage_df)
    archive = sync.archive_table_for(stage)
    archive.overwrite(load(spark, data_dir, "stage_customer_deleted_rows"), {"operation": "land"}, version=0)
    for _ in range(2):
        sync.archive_vanished(stage, archive, src, CUSTOMER_KEY, RUN_TIME)
    return archive.read()


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the archive without the copies left by retried runs."""
    archive = fresh_table(spark, "archive_compaction", "stage_customer_deleted_rows",
                          load(spark, data_dir, "stage_customer_deleted_rows"))
    archive.overwrite(archive.read().distinct(), {"operation": "compact"})
    return archive.read()


def returned_keys_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived customers that are live in the source again, with their deletion history."""
    archive = load(spark, data_dir, "stage_customer_deleted_rows")
    src_keys = load(spark, data_dir, "customer_source").select(CUSTOMER_KEY)
    returned = archive.join(src_keys, CUSTOMER_KEY, "left_semi")
    return returned.groupBy(CUSTOMER_KEY).agg(F.count_distinct("row_updated_time").alias("times_deleted"),
                                              F.max("row_updated_time").alias("last_deleted_time"))


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data files under the tables folder, searched recursively."""
    return files.file_inventory(spark, data_dir)


# -- generated customers -----------------------------------------------------------------------

def distinct_customer_count(spark: SparkSession, data_dir: str) -> int:
    """Number of distinct non-NULL customer ids in the source: the size of the generated tables."""
    src = load(spark, data_dir, "customer_source")
    return src.filter(F.col(CUSTOMER_KEY).isNotNull()).select(CUSTOMER_KEY).distinct().count()


def generate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """As many synthetic customers as the source has distinct ids."""
    return G.generate_customers(spark.range(distinct_customer_count(spark, data_dir)), SEED, LOAD_TIME)


def generate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.range(distinct_customer_count(spark, data_dir)).select("id", G.full_names(F.col("id"), SEED).alias("name"))


def generate_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.range(distinct_customer_count(spark, data_dir)).select("id", G.addresses(F.col("id"), SEED).alias("address"))


def generate_phones(spark: SparkSession, data_dir: str, per_row: bool = False) -> DataFrame:
    return spark.range(distinct_customer_count(spark, data_dir)).select(
        "id", G.phones(F.col("id"), SEED, per_row).alias("phone_number"))


def range_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids 0 to n-1, n being the number of claim extract rows."""
    return spark.range(load(spark, data_dir, "claim_snapshots").count())
