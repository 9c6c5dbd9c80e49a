"""Mixing sources to target weights by Sainte-Laguë apportionment.

A mixture is a number of equal blocks of words. Blocks are seats: they go one by one to the source with the
highest quotient weight / (2 * seats + 1), first between the sources and then, within a source, between its
shards, which gives whole quotas that are as close to the targets as blocks allow. A shard lines up its
documents in a seeded random order; its quota is taken from a seeded block onwards, around the end and over
again as often as needed. Documents are cut only where a shard's quota begins or ends.
"""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lockstep.llm import text as tx

WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 1024


def cycling_weights(sources: Sequence[str | None]) -> list[float]:
    """Weights 1, 2, 3, 1, 2, 3, ... in the order of the sources."""
    return [1.0 + i % 3 for i in range(len(sources))]


def capped_targets(sizes: Sequence[int], weights: Sequence[float], most_repeats: int) -> list[float]:
    """Share out the sum of ``sizes`` by weight; none gets over ``most_repeats`` times its size, others take the excess."""
    size, weight = np.asarray(sizes, float), np.asarray(weights, float)
    target, open_ = np.zeros(len(size)), weight > 0
    while open_.any():
        rest = size.sum() - target[~open_].sum()
        share = np.where(open_, rest * weight / weight[open_].sum(), target)
        over = open_ & (share > most_repeats * size)
        target = np.where(over, most_repeats * size, share)
        if not over.any():
            break
        open_ &= ~over
    return target.tolist()


def sainte_lague(weights: Sequence[float], seats: int, most: Sequence[int]) -> list[int]:
    """Seats by the highest quotients weight / (2 * seats + 1), none above ``most``; ties go to the earlier one.

    A divisor just too large for all seats is found by bisection; the few seats left are dealt one at a time.
    """
    weight, cap = np.asarray(weights, float), np.where(np.asarray(weights, float) > 0, most, 0).astype(np.int64)
    seats = min(seats, int(cap.sum()))
    given = lambda per_weight: np.minimum(np.floor(weight * per_weight + 0.5).astype(np.int64), cap)
    low, high = 0.0, (seats + 1.0) / max(weight[weight > 0].min(initial=1.0), 1e-300)
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if given(middle).sum() <= seats else (low, middle)
    got = given(low)
    queue = [(-weight[i] / (2 * got[i] + 1), i) for i in range(len(got)) if got[i] < cap[i]]
    heapq.heapify(queue)
    for _ in range(seats - int(got.sum())):
        _, i = heapq.heappop(queue)
        got[i] += 1
        if got[i] < cap[i]:
            heapq.heappush(queue, (-weight[i] / (2 * got[i] + 1), i))
    return got.tolist()


def mix_sources(docs: DataFrame, weights: Callable[[Sequence[str | None]], Sequence[float]] = cycling_weights,
                source_column: str = "source", id_column: str = "doc_id", text_column: str = "text", most_repeats: int = 3,
                block_words: int = 16, shard_words: int = 1 << 18, seed: int = 7) -> DataFrame:
    """Decide how many words of each document the mixture takes; the mixture is as large as all documents.

    ``weights`` gets the sources in code point order, NULL last. Returns every row of ``docs`` as a struct ``document``, with
    size, source_size, target (its source's), taken, and parts: the (start, length) stretches of words to take. The order of
    documents depends on their ids and sizes alone, so reruns agree. Memory on Spark's driver is bounded by
    1024 numbers per source.
    """
    spark = docs.sparkSession
    order = F.xxhash64(F.lit(seed), F.col(id_column))
    rows = docs.select(F.struct("*").alias("document"), F.col(source_column).cast("string").alias("source"), F.col(id_column).alias("id"),
                       F.coalesce(F.regexp_count(F.col(text_column).cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                       order.alias("order"), F.pmod(order, F.lit(BUCKETS)).cast("int").alias("bucket"))
    buckets: dict = defaultdict(lambda: np.zeros(BUCKETS, np.int64))
    for r in rows.groupBy("source", "bucket").agg(F.sum("size").alias("size")).toLocalIterator():
        buckets[r.source][r.bucket] = r.size
    sources = sorted(buckets, key=lambda s: (s is None, s or ""))
    sizes = [int(buckets[s].sum()) for s in sources]
    targets = capped_targets(sizes, weights(sources), most_repeats)
    blocks = lambda words: -(-words // block_words)
    quotas = sainte_lague(targets, round(sum(targets) / block_words), [blocks(most_repeats * n) for n in sizes])

    plan = []
    for source, size, target, quota in zip(sources, sizes, targets, quotas, strict=True):
        shards = min(BUCKETS, 1 << max(0, (size // shard_words).bit_length()))
        held = buckets[source].reshape(-1, shards).sum(0).tolist()
        parts = sainte_lague(held, quota, [blocks(most_repeats * n) for n in held])
        plan += [(source, shards, shard, size, target, n, min(q * block_words, most_repeats * n)) for shard, (n, q) in enumerate(zip(held, parts, strict=True))]
    plan = spark.createDataFrame(plan, "source string, shards int, shard int, source_size long, target double, held long, quota long")
    shards = plan.select(F.col("source").alias("of"), F.col("shards")).distinct()
    rows = rows.join(F.broadcast(shards), F.col("source").eqNullSafe(F.col("of"))).withColumn("shard", F.col("bucket") % F.col("shards"))
    plan = plan.select(F.col("source").alias("of"), F.col("shard").alias("at"), "source_size", "target", "held", "quota")

    line = Window.partitionBy("source", "shard").orderBy("order", "id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.drop("of").withColumn("end", F.sum("size").over(line)).join(
        F.broadcast(plan), F.col("source").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("at")))
    begin, held = F.col("end") - F.col("size"), F.greatest("held", F.lit(1))
    start = F.pmod(F.xxhash64(F.lit(seed), "source", "shard"), F.ceil(held / block_words)) * block_words
    stop = start + F.col("quota") % held

    def overlap(low, high):
        first = F.greatest(begin, low)
        return F.struct((first - begin).alias("start"), F.greatest(F.least("end", high) - first, F.lit(0)).cast("long").alias("length"))

    whole = F.array_repeat(F.struct(F.lit(0).cast("long").alias("start"), F.col("size").alias("length")), F.floor(F.col("quota") / held).cast("int"))
    cut = F.array(overlap(start, F.least(stop, "held")), overlap(F.lit(0), stop - F.col("held")))
    parts = F.filter(F.concat(whole, cut), lambda p: p["length"] > 0)
    return placed.withColumn("parts", parts).select(
        "document", "size", "source_size", "target", F.aggregate("parts", F.lit(0).cast("long"), lambda total, p: total + p["length"]).alias("taken"), "parts")


def cut_words(text: str, start: int, length: int) -> str:
    """``length`` words of a text from word ``start`` on, with the white space between them."""
    spans = [m.span() for m in re.finditer(WORD, text)][start:start + length]
    return text[spans[0][0]:spans[-1][1]] if spans else ""


def mixed_documents(mixed: DataFrame, text_column: str = "text") -> DataFrame:
    """The mixture itself, with the columns of the documents: one row per part taken, its text cut to that part."""
    @F.pandas_udf("string")
    def cut(text: pd.Series, start: pd.Series, length: pd.Series, size: pd.Series) -> pd.Series:
        return pd.Series([t if n == s else cut_words(t, a, n) for t, a, n, s in zip(text, start, length, size, strict=True)], dtype=object)

    rows = tx.small_batches(mixed).select("document", "size", F.explode("parts").alias("part"))
    text = cut(F.col("document")[text_column], "part.start", "part.length", "size")
    return rows.select(*[(text if c == text_column else F.col("document")[c]).alias(c) for c in mixed.schema["document"].dataType.names])
