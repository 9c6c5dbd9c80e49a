"""Structured Streaming jobs that keep tables in step with a feed of rows.

Each job takes a streaming DataFrame (any Spark source: a folder of files, Kafka...), a
versioned sink table and a checkpoint folder. Micro-batches are applied with ``foreachBatch``;
every version a micro-batch writes records its batch id, and a batch whose id is already
recorded is skipped. Together with the checkpoint of consumed input this gives exactly-once
application across restarts: a restart resumes after the last committed offsets, and a batch
replayed after a crash between the sink commit and the offset commit is recognised and
skipped.
"""

from __future__ import annotations

import datetime as _dt
import json
import warnings
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lockstep.functions.columns import as_timestamp, col, parse_keys, resolve
from lockstep.operators.diff import S, T, field, key_is_null, pair_partial_source, present
from lockstep.operators.dml import latest_per_key
from lockstep.sources.tables import VersionedTable

class Progress:
    """Which micro-batches of one stream a table already holds.

    Batch numbers start again with every new checkpoint, so they are noted under the id that
    Spark gives the stream and keeps in its checkpoint folder. Several streams may share a table.
    """

    def __init__(self, table: VersionedTable, checkpoint: str):
        self.table, self.checkpoint = table, checkpoint

    @property
    def stream(self) -> str:
        return json.loads(self.table._fs.read_bytes(f"{self.checkpoint}/metadata"))["id"]

    def holds(self, batch_id: int) -> bool:
        return batch_id <= self.table.notes().get("streams", {}).get(self.stream, -1)

    def notes(self, batch_id: int) -> dict:
        """The notes to commit together with the rows of a micro-batch."""
        return {"streams": {**self.table.notes().get("streams", {}), self.stream: batch_id}}

    def tag(self, batch_id: int) -> str:
        return f"{self.stream}-{batch_id}"


def exactly_once(table: VersionedTable, apply: Callable[[DataFrame, DataFrame, int], DataFrame],
                 checkpoint: str, append: bool = False) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes ``apply(batch, current, batch_id)`` once per batch id.

    With ``append`` the result is added to the table as a new part instead of replacing it.
    """
    progress = Progress(table, checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if progress.holds(batch_id):
            return
        info = {"operation": "stream_append" if append else "stream_merge"}
        if append:
            out = apply(batch, None, batch_id)
            table.append(out, batch=progress.tag(batch_id), info=info, notes=progress.notes(batch_id))
        else:
            out = apply(batch, table.read(), batch_id)
            table.overwrite(out, info, notes=progress.notes(batch_id))
    return handle


def run_to_end(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
               output_mode: str = "append", trigger: dict | None = None) -> StreamingQuery:
    """Start the stream with ``foreachBatch(handle)``.

    By default it processes everything the source holds now, in as many micro-batches as that
    takes, and returns once done. Pass a trigger such as ``{"processingTime": "1 minute"}`` to
    keep it running; the query is then returned while active.
    """
    q = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
         .foreachBatch(handle).trigger(**(trigger or {"availableNow": True})).start())
    if trigger is None:
        q.awaitTermination()
        late = sum(o.numRowsDroppedByWatermark for p in q.recentProgress for o in p.stateOperators)
        if late:
            warnings.warn(f"{late} rows came later than the watermark allows and were not counted", stacklevel=2)
    return q


# -- latest row per key ----------------------------------------------------------------------

def stream_latest(stream: DataFrame, table: VersionedTable, keys: str | Sequence[str], order_col: str,
                  checkpoint: str, trigger: dict | None = None, compact_every: int = 8) -> StreamingQuery:
    """Keep ``table`` answering "each key's row from its greatest ``order_col``" (e.g. load number).

    Merge on read: a micro-batch appends only its newest row per key (idempotently, keyed by the
    batch id), so its cost follows the batch, not the table; :func:`read_latest` resolves the
    newest row per key when reading. Every ``compact_every`` parts the table is rewritten as a
    single part holding one row per key, which bounds the read cost.
    """
    keys = parse_keys(keys)
    table.create_if_missing(stream.schema)

    progress = Progress(table, checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if progress.holds(batch_id):
            return
        newest = latest_per_key(batch, keys, order_col)
        if len(table.manifest()["parts"]) + 1 >= compact_every:
            table.overwrite(latest_per_key(table.read().unionByName(newest), keys, order_col),
                            {"operation": "stream_compact"}, notes=progress.notes(batch_id))
        else:
            table.append(newest, batch=progress.tag(batch_id), info={"operation": "stream_append"}, notes=progress.notes(batch_id))
    return run_to_end(stream, handle, checkpoint, trigger=trigger)


def read_latest(table: VersionedTable, keys: str | Sequence[str], order_col: str,
                version: int | None = None) -> DataFrame:
    """One row per key from a table kept by :func:`stream_latest`: the row with the greatest ``order_col``."""
    return latest_per_key(table.read(version), parse_keys(keys), order_col)


# -- newer-wins upsert -----------------------------------------------------------------------

def upsert_newer(batch: DataFrame, stage: DataFrame, keys: Sequence[str], ts_col: str,
                 batch_time: _dt.datetime) -> DataFrame:
    """Apply a batch to a hard-sync stage where strictly newer by ``ts_col``.

    Rows with a NULL key are dropped. Per key the batch row with the greatest ``ts_col`` is
    taken; it replaces the stage row only when strictly newer (the stage wins ties). Changed and
    new rows get ``row_updated_time`` (and, for new keys, ``row_inserted_time``) = ``batch_time``.

    Spark may broadcast the batch's newest rows when they are few; the stage is not shuffled then.
    """
    keys = resolve(stage, keys)
    shared = [c for c in stage.columns if c.lower() in {b.lower() for b in batch.columns}]
    b = batch.select(*[col(c) for c in resolve(batch, shared)]).toDF(*shared).filter(~key_is_null(keys))
    newest = latest_per_key(b, keys, ts_col)
    j = pair_partial_source(newest, stage, keys)
    types = {f.name: f.dataType for f in stage.schema.fields}
    ins = ~present(T)
    newer = present(S) & present(T) & (field(S, ts_col) > field(T, ts_col))
    ts = as_timestamp(batch_time)
    out = []
    for c in stage.columns:
        if c in keys:
            out.append(col(c))
        elif c == "is_deleted":
            out.append(F.when(ins | newer, F.lit(0)).otherwise(field(T, c)).cast(types[c]).alias(c))
        elif c == "row_inserted_time":
            out.append(F.when(ins, ts).otherwise(field(T, c)).alias(c))
        elif c == "row_updated_time":
            out.append(F.when(ins | newer, ts).otherwise(field(T, c)).alias(c))
        elif c in shared:
            out.append(F.when(ins | newer, field(S, c)).otherwise(field(T, c)).alias(c))
        else:
            out.append(F.when(ins, F.lit(None).cast(types[c])).otherwise(field(T, c)).alias(c))
    return j.select(*out)


def stream_newer_upsert(stream: DataFrame, stage: VersionedTable, keys: str | Sequence[str], ts_col: str,
                        checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Upsert a feed into a hard-sync stage, newer rows winning; late and repeated rows are harmless."""
    keys = parse_keys(keys)

    def apply(batch: DataFrame, current: DataFrame, _: int) -> DataFrame:
        return upsert_newer(batch, current, keys, ts_col, _dt.datetime.now(_dt.timezone.utc))
    return run_to_end(stream, exactly_once(stage, apply, checkpoint), checkpoint, trigger=trigger)


# -- change counts between consecutive loads --------------------------------------------------

CHANGE_EVENT_SCHEMA = "load_id int, kind string"
STATE_SCHEMA = "last_load int, last_hash string"


def _claim_classifier():
    """Per key: compare each new load's row with the previous load's, remembering only (load, hash).

    Built by a factory so the function travels to Python workers by value.
    """
    def classify(key, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        frames = list(rows)
        pdf = frames[0] if len(frames) == 1 else pd.concat(frames, ignore_index=True)
        loads = pdf["load_id"].to_numpy()
        hashes = pdf["row_hash"].to_numpy()
        if len(loads) > 1:
            order = loads.argsort(kind="stable")
            loads, hashes = loads[order], hashes[order]
        last_load, last_hash = state.get if state.exists else (None, None)
        out_loads, out_kinds = [], []
        for load_id, h in zip(loads.tolist(), hashes.tolist()):
            if last_load is not None and load_id <= last_load:
                continue
            if last_load is not None and load_id == last_load + 1:
                out_kinds.append("updated" if h != last_hash else "unchanged")
            else:
                out_kinds.append("inserted")
            out_loads.append(load_id)
            last_load, last_hash = load_id, h
        state.update((last_load, last_hash))
        yield pd.DataFrame({"load_id": out_loads, "kind": out_kinds})
    return classify


def row_hash(columns: Sequence[str]) -> F.Column:
    """A 128-bit digest of the row's values (JSON text keeps NULLs and nesting apart).

    Times are written in UTC with all six decimals, so a change of a microsecond counts and the session's zone doesn't.
    """
    exact = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
             "timeZone": "UTC"}
    return F.md5(F.to_json(F.struct(*[col(c).alias(c) for c in columns]), exact))


def stream_load_changes(stream: DataFrame, table: VersionedTable, key: str, load_col: str,
                        payload: Sequence[str], checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Count, per load, the keys inserted, updated and unchanged relative to the previous load.

    The per-key state lives in Spark's state store and is updated incrementally, which suits
    feeds where a micro-batch touches few keys; when every micro-batch carries most keys (full
    extracts), :func:`stream_load_changes_by_table` avoids the per-key Python call and is faster.
    State per key is only the last load number and a digest of its row. Each micro-batch's
    events are aggregated to (load, kind, count) and appended to ``table``; deleted keys follow
    from the totals (see :func:`load_change_counts`).
    """
    events = (stream.select(col(key).alias("_key"), F.col(load_col).cast("int").alias("load_id"),
                            row_hash(payload).alias("row_hash"))
              .groupBy("_key")
              .applyInPandasWithState(_claim_classifier(), CHANGE_EVENT_SCHEMA, STATE_SCHEMA, "append",
                                      GroupStateTimeout.NoTimeout))

    def apply(batch: DataFrame, _cur, batch_id: int) -> DataFrame:
        return batch.groupBy("load_id", "kind").agg(F.count(F.lit(1)).alias("n"))
    if not table.exists():
        table.create_if_missing(
            stream.sparkSession.createDataFrame([], "load_id int, kind string, n bigint").schema)
    return run_to_end(events, exactly_once(table, apply, checkpoint, append=True), checkpoint, trigger=trigger)


def load_change_counts(events: DataFrame) -> DataFrame:
    """Per load: inserted, updated, deleted and unchanged keys.

    ``deleted`` for load k is the number of keys of load k-1 that load k did not carry on:
    keys(k-1) - updated(k) - unchanged(k).
    """
    per = events.groupBy("load_id").agg(
        *[F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("n"))), F.lit(0)).cast("bigint").alias(k)
          for k in ("inserted", "updated", "unchanged")])
    per = per.withColumn("_keys", F.col("inserted") + F.col("updated") + F.col("unchanged"))
    prev = per.select((F.col("load_id") + 1).alias("load_id"), F.col("_keys").alias("_prev_keys"))
    out = per.join(prev, "load_id", "left")
    deleted = F.coalesce(F.col("_prev_keys") - F.col("updated") - F.col("unchanged"), F.lit(0)).cast("bigint")
    return out.select("load_id", "inserted", "updated", deleted.alias("deleted"), "unchanged")


# -- hourly change counts ------------------------------------------------------------------------

def stream_hourly_changes(stream: DataFrame, table: VersionedTable, key: str, time_col: str,
                          checkpoint: str, lateness: str = "400 days", trigger: dict | None = None) -> StreamingQuery:
    """Count distinct (key, time) changes per UTC hour of ``time_col``, late rows included.

    The watermark bounds the de-duplication and window state; ``lateness`` must cover the
    oldest change the feed can still deliver. Windows are emitted in update mode and upserted
    into ``table`` by window start, so every emitted count replaces the previous one.
    """
    changes = (stream.select(col(key).alias("_key"), col(time_col).alias("_t"))
               .withWatermark("_t", lateness)
               .dropDuplicates(["_key", "_t"])
               .groupBy(F.window("_t", "1 hour"))
               .agg(F.count(F.lit(1)).alias("changes"))
               .select(F.col("window.start").alias("window_start"), "changes"))

    def apply(batch: DataFrame, current: DataFrame, _: int) -> DataFrame:
        kept = current.join(batch.select("window_start"), "window_start", "left_anti")
        return kept.unionByName(batch)
    table.create_if_missing(stream.sparkSession.createDataFrame([], "window_start timestamp, changes bigint").schema)
    return run_to_end(changes, exactly_once(table, apply, checkpoint), checkpoint, output_mode="update", trigger=trigger)


# -- change counts with a keyed state table ----------------------------------------------------

def _state_step(batch: DataFrame, state: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Classify a micro-batch of (key, load, hash) rows against the keyed state.

    Returns (events, new state). Loads at or before a key's last seen load are ignored (identical
    repeats, replays); within the batch a key's loads are taken in order, the state supplying
    the previous load of the first one.
    """
    b = batch.distinct().join(state, "_key", "left").filter(
        F.col("last_load").isNull() | (F.col("load_id") > F.col("last_load")))
    w = Window.partitionBy("_key").orderBy("load_id")
    lag_load = F.lag("load_id").over(w)
    prev_load = F.coalesce(lag_load, F.col("last_load"))
    prev_hash = F.when(lag_load.isNotNull(), F.lag("row_hash").over(w)).otherwise(F.col("last_hash"))
    kind = (F.when(prev_load.isNull() | (prev_load != F.col("load_id") - 1), "inserted")
            .when(prev_hash != F.col("row_hash"), "updated").otherwise("unchanged"))
    events = b.select("_key", "load_id", "row_hash", kind.alias("kind"))
    newest = events.groupBy("_key").agg(F.max_by(F.struct(F.col("load_id").alias("last_load"),
                                                          F.col("row_hash").alias("last_hash")), "load_id").alias("_n"))
    merged = state.join(newest, "_key", "full_outer").select(
        "_key", F.coalesce(F.col("_n.last_load"), F.col("last_load")).alias("last_load"),
        F.when(F.col("_n").isNotNull(), F.col("_n.last_hash")).otherwise(F.col("last_hash")).alias("last_hash"))
    return events, merged


def stream_load_changes_by_table(stream: DataFrame, state_table: VersionedTable, key: str, load_col: str,
                                 payload: Sequence[str], checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Like :func:`stream_load_changes`, with the per-key state kept in a versioned table.

    Each micro-batch joins its rows with the state (JVM only, no Python worker), writes the new
    state as the next version and records that batch's (load, kind) counts in the same commit,
    so state and counts move together exactly once per batch id.
    """
    rows = stream.select(col(key).alias("_key"), F.col(load_col).cast("int").alias("load_id"),
                         row_hash(payload).alias("row_hash"))
    key_type = stream.schema[key].dataType.simpleString()
    state_table.create_if_missing(stream.sparkSession.createDataFrame(
        [], f"_key {key_type}, last_load int, last_hash string").schema)

    progress = Progress(state_table, checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if progress.holds(batch_id):
            return
        events, merged = _state_step(batch, state_table.read())
        events = events.persist()
        counts = [[r["load_id"], r["kind"], r["n"]] for r in
                  events.groupBy("load_id", "kind").agg(F.count(F.lit(1)).alias("n")).collect()]
        state_table.overwrite(merged, {"operation": "stream_state", "counts": counts}, notes=progress.notes(batch_id))
        events.unpersist()
    return run_to_end(rows, handle, checkpoint, trigger=trigger)


def counts_from_state_log(state_table: VersionedTable) -> DataFrame:
    """The (load_id, kind, n) counts recorded by every committed micro-batch."""
    rows = [tuple(c) for m in state_table.history() for c in m.get("info", {}).get("counts", [])]
    return state_table.spark.createDataFrame(rows, "load_id int, kind string, n bigint")
