"""Matching the rows of two streams, however long one side has to wait for the other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lockstep.functions.columns import col
from lockstep.sources.tables import VersionedTable
from lockstep.streaming.jobs import Progress, run_to_end

ROW, PARTNER, MATCH = "row", "partner", "match"


def _first_loads(df: DataFrame, key: str, on: str, load_col: str) -> DataFrame:
    return df.groupBy("kind", col(key), col(on)).agg(F.min(load_col).alias(load_col))


def stream_matches(rows: DataFrame, partners: DataFrame, table: VersionedTable, key: str, on: str, load_col: str, checkpoint: str,
                   trigger: dict | None = None, compact_every: int = 32) -> StreamingQuery:
    """Deliver to ``table`` each (``key``, ``on``) of ``rows`` once ``partners`` has the same ``on`` too, whichever of the two comes first.

    Each micro-batch appends one part, in one commit: what it saw for the first time (``kind`` row or partner, or again if with an earlier ``load_col``),
    and a ``match`` for every pair that is complete now and wasn't before. A replayed micro-batch is skipped, so no match is lost or repeated.
    Nothing is forgotten, so a row may wait for ever; what is kept are keys and load numbers alone. After ``compact_every`` parts they are written
    together. NULL matches nothing. Keys are merged, not broadcast: what is kept never passes through the driver. :func:`matched_rows` reads the state of all rows.
    """
    keyed = lambda df, kind, value: df.select(F.lit(kind).alias("kind"), value.alias(key), col(on), col(load_col))
    key_type = rows.schema[key].dataType
    events = keyed(rows, ROW, col(key)).unionByName(keyed(partners, PARTNER, F.lit(None).cast(key_type)))
    table.create_if_missing(events.schema)
    progress = Progress(table, checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if progress.holds(batch_id):
            return
        past = table.read()
        known = _first_loads(past.filter(F.col("kind") != MATCH), key, on, load_col).withColumnRenamed(load_col, "_before")
        kind = lambda df, which: df.filter(F.col("kind") == which)
        seen = lambda which, names: kind(_first_loads(batch, key, on, load_col), which).join(kind(known, which).select(*names, "_before").hint("merge"), names, "left").filter(
            F.col("_before").isNull() | (F.col(load_col) < F.col("_before"))).select("kind", key, on, load_col, F.col("_before").isNull().alias("_new"))
        news = seen(ROW, [key, on]).unionByName(seen(PARTNER, [on])).persist()
        new_rows, new_partners = kind(news, ROW).filter("_new"), kind(news, PARTNER).filter("_new").select(on)
        complete = new_rows.select(key, on).join(new_partners.union(kind(known, PARTNER).select(on)).hint("merge"), on, "left_semi").unionByName(
            kind(known, ROW).select(key, on).join(new_partners.hint("merge"), on, "left_semi"))
        out = news.drop("_new").unionByName(complete.select(F.lit(MATCH).alias("kind"), key, on, F.lit(None).cast(events.schema[load_col].dataType).alias(load_col)))
        if len(table.manifest()["parts"]) >= compact_every:
            table.overwrite(_first_loads(past.unionByName(out), key, on, load_col), {"operation": "stream_compact"}, notes=progress.notes(batch_id))
        else:
            table.append(out, batch=progress.tag(batch_id), info={"operation": "stream_append"}, notes=progress.notes(batch_id))
        news.unpersist()
    return run_to_end(events, handle, checkpoint, trigger=trigger)


def matched_rows(table: VersionedTable, key: str, on: str, load_col: str) -> DataFrame:
    """Every (``key``, ``on``) seen so far with ``row_load`` and ``partner_load``, the first loads that held either side, and ``matched_load``, the later of the
    two; both are NULL while the row waits."""
    first = _first_loads(table.read().filter(F.col("kind") != MATCH), key, on, load_col)
    partners = first.filter(F.col("kind") == PARTNER).select(on, F.col(load_col).alias("partner_load"))
    joined = first.filter(F.col("kind") == ROW).select(key, on, F.col(load_col).alias("row_load")).join(partners.hint("merge"), on, "left")
    return joined.select(key, on, "row_load", "partner_load", F.when(F.col("partner_load").isNotNull(), F.greatest("row_load", "partner_load")).alias("matched_load"))
