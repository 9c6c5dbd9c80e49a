"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification.

Every text becomes a weighted set of five-word shingles (weight 1 + ln of how often it occurs). Each
shingle is a Poisson process whose rate is its weight: its arrivals fall on random signature slots, and a
slot keeps the shingle that arrives first. Two signatures then agree in a slot with probability equal to the
probability Jaccard similarity of the sets, whatever their total weights. A shingle stops as soon as its
next arrival is later than every slot's first one, so long texts cost little more than one arrival a shingle.

Signatures are cut into bands; documents that agree in a whole band are candidates, and candidates count as
near duplicates if the Jaccard similarity of their shingle sets, worked out exactly, is at least 0.8.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lockstep.llm import text as tx
from lockstep.llm.linking import link_contents, possible_matches, possible_members, shared_buckets, store

SHINGLE_WORDS = 5
BANDS = 21
BAND_ROWS = 6


def shingles(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(rows, 32-bit shingle hashes, counts), each shingle once per row, sorted by both.

    A text of fewer than ``words`` words has one shingle, all of it; a text without words has none.
    """
    starts, ends, rows = tx.find_words(data, offsets)
    hashes = tx.hash_words(data, starts, ends)
    if not len(rows):
        return rows, hashes.astype(np.uint32), rows
    total = np.zeros(len(hashes), np.uint64)
    for k in range(words):
        ahead = np.zeros(len(hashes), np.uint64)
        if k < len(hashes):
            same = rows[k:] == rows[:len(rows) - k]
            ahead[:len(hashes) - k] = np.where(same, hashes[k:], 0)
        total = tx.mix(total ^ ahead)
    position = np.arange(len(rows)) - np.repeat(first := tx.starts_of_runs(rows), np.diff(first, append=len(rows)))
    left = np.repeat(np.diff(first, append=len(rows)), np.diff(first, append=len(rows))) - position
    full = (left >= words) | (position == 0)
    keys = np.sort(rows[full].astype(np.uint64) << np.uint64(32) | total[full] >> np.uint64(32))
    own = tx.starts_of_runs(keys)
    return (keys[own] >> np.uint64(32)).astype(np.int64), keys[own].astype(np.uint32), np.diff(own, append=len(keys))


def signatures(rows: np.ndarray, elements: np.ndarray, weights: np.ndarray, n_rows: int, slots: int) -> np.ndarray:
    """ProbMinHash signature (``slots`` element hashes) of each row's weighted set; zeros for an empty set."""
    arrival = np.full(n_rows * slots, np.inf)
    holder = np.zeros(n_rows * slots, np.uint64)
    state, clock = tx.mix(elements.astype(np.uint64)), np.zeros(len(rows))
    seed, base = state.copy(), rows * slots
    while len(rows):
        state = tx.mix(state)
        clock = clock - np.log((state >> np.uint64(11)).astype(float) * 2.0 ** -53 + 2.0 ** -54) / weights
        slot = base + ((state & np.uint64(0x7FF)) * np.uint64(slots) >> np.uint64(11)).astype(np.int64)
        np.minimum.at(arrival, slot, clock)
        won = arrival[slot] == clock
        holder[slot[won]] = seed[won]
        latest = arrival.reshape(n_rows, slots).max(1)
        on = clock < latest[rows]
        rows, weights, clock, state, seed, base = (a[on] for a in (rows, weights, clock, state, seed, base))
    return holder.reshape(n_rows, slots)


def sketch(texts: DataFrame, words: int, bands: int, band_rows: int, with_shingles: bool = False) -> DataFrame:
    """(id, digest, size, bands) and, if asked for, the shingles of every row of ``texts`` (id, text) with at least one word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in tx.slices(batch.column(2)):
                n = last - first
                rows, elements, counts = shingles(data, offsets, words)
                signed = signatures(rows, elements, 1 + np.log(counts), n, bands * band_rows)
                keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), (n, bands))
                for k in range(band_rows):
                    keys = tx.mix(keys ^ signed.reshape(n, bands, band_rows)[:, :, k])
                sizes = np.bincount(rows, minlength=n)
                banded = pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * bands, pa.array(keys.ravel().view(np.int64)))
                out = {"id": batch.column(0)[first:last], "digest": batch.column(1)[first:last], "size": pa.array(sizes), "bands": banded}
                if with_shingles:
                    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                    out["shingles"] = pa.ListArray.from_arrays(ends, pa.array(elements.view(np.int32)))
                yield pa.RecordBatch.from_pydict(out).filter(pa.array(sizes > 0))

    rows = texts.select("id", F.unhex(F.md5("text")).alias("digest"), "text")
    kind = rows.schema["id"].dataType.simpleString()
    return tx.small_batches(rows).mapInArrow(run, f"id {kind}, digest binary, size bigint, bands array<bigint>" + ", shingles array<int>" * with_shingles)


def shared_elements(sets: pa.ListArray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """How many elements the sets of rows ``x[i]`` and ``y[i]`` have in common, for each i."""
    known, codes = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    offsets = sets.offsets.to_numpy() - sets.offsets[0].as_py()
    out, marked = np.zeros(len(x), np.int64), np.zeros(len(known), bool)
    order = np.argsort(x, kind="stable")
    for run in np.split(order, tx.starts_of_runs(x[order])[1:]) if len(x) else []:
        own = codes[offsets[x[run[0]]]:offsets[x[run[0]] + 1]]
        marked[own] = True
        for i in run:
            out[i] = np.count_nonzero(marked[codes[offsets[y[i]]:offsets[y[i] + 1]]])
        marked[own] = False
    return out


def near_duplicate_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", similarity: float = 0.8,
                           words: int = SHINGLE_WORDS, bands: int = BANDS, band_rows: int = BAND_ROWS) -> DataFrame:
    """(id, class_id) of every document: documents linked by exact or near copies share a class.

    ``class_id`` is the smallest id of the class. A text without words copies nothing and is a class of its
    own. A row without an id gets no class unless it is an exact copy. Rows that repeat an id stand for one document.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    texts = store(sketch(rows, words, bands, band_rows), "sketches")
    copies = texts.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1").select("digest", "first")
    copies = store(texts.select("id", "digest").join(copies, "digest").filter("id <> first or id is null").select("id", "first"), "copies")
    members = texts.join(copies.select("id"), "id", "left_anti").filter("id is not null").select("id", "digest", "bands")
    shared = shared_buckets(store(possible_members(members, "bands"), "members"))
    met = store(shared.select("id").distinct(), "met")
    # Shingles take more room than the texts, so only documents that share a bucket get them.
    sets = sketch(possible_matches(rows, met), words, bands, band_rows, with_shingles=True)
    sets = store(sets.join(met, "id").select("id", "size", F.col("bands").alias("keys"), "shingles"), "sets")

    def likeness(rows: pa.Table, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """The share of equal bands, if the sizes are close and this is the first band in which the texts meet."""
        size, keys = rows["size"].to_numpy(), rows["keys"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
        same = keys[x] == keys[y]
        close = np.minimum(size[x], size[y]) >= similarity * np.maximum(size[x], size[y])
        return np.where(close & (same.argmax(1) == rows["band"].to_numpy()[x]), same.mean(1), 0)

    def similar(rows: pa.Table, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        size, common = rows["size"].to_numpy(), shared_elements(rows["shingles"].combine_chunks(), x, y)
        return common >= similarity * (size[x] + size[y] - common)

    labels = link_contents(shared, sets, likeness, similar)
    firsts = copies.groupBy("id").agg(F.min("first").alias("first"))
    first = docs.select(F.col(id_column).alias("id")).join(firsts, "id", "left").select("id", F.coalesce("first", "id").alias("own"))
    found = first.join(labels.withColumnRenamed("id", "own"), "own", "left")
    return found.select(F.col("id").alias(id_column), F.coalesce("label", "own").alias("class_id"))


def keep_first_of_each_class(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one document, the smallest id, of each class of near duplicates; rows that repeat an id go too.

    Texts without words and rows without an id all stay.
    """
    classes = near_duplicate_classes(docs, id_column, text_column)
    others = classes.filter(F.col(id_column) != F.col("class_id")).select(F.col(id_column).alias("copy")).distinct()
    rows = docs.select(F.struct("*").alias("document"), F.col(id_column).alias("copy")).join(others, "copy", "left_anti")
    turn = F.row_number().over(Window.partitionBy("copy", F.when(F.col("copy").isNull(), F.rand(1))).orderBy("copy"))
    return rows.withColumn("turn", turn).filter("turn = 1").select("document.*")
