"""Removing lines that repeat, exactly or nearly, across a corpus.

Lines are normalised (ASCII case, common punctuation and spacing do not count) and get a MinHash sketch of their words, in which
longer words weigh more: two lines agree in a slot about as often as their words, by length, are the same. Scripts that may be written
without spaces (Chinese, Japanese, Thai and others) count by runs of three characters instead of by words. Lines meet if they agree
in all slots of one of several bands, which finds nearly all lines that differ in up to a fifth of their letters, whatever their
length. Lines that meet are compared by edit distance, similar ones are linked, and of each connected group only the first
occurrence (smallest document id, then line number) stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.llm import edits
from lockstep.llm import text as tx
from lockstep.llm.linking import link_contents, mark_possible, possible_matches, possible_members, shared_buckets, store

PUNCTUATION = b".,;:!?\"'()[]"
CODES = tx.byte_codes(fold_case=True, ignored=PUNCTUATION)
BANDS = 12
#: Slots of 16 bits, so that a number of 64 bits holds those of a band.
BAND_SLOTS = 4
#: Lines that meet by chance mostly agree in fewer slots, and similar ones hardly ever do; the former are not worth an edit distance.
FEWEST_EQUAL_SLOTS = 12
#: First bytes of characters that take three or more, but for general punctuation and symbols (0xE2) and full-width forms (0xEF).
WIDE = np.zeros(256, bool)
WIDE[[0xE0, 0xE1, *range(0xE3, 0xEF), *range(0xF0, 0xF5)]] = True
_BYTES = np.arange(256)
#: For each byte, 1 if a counted character begins there, and in the upper 32 bits how much it adds to the weight of its word: nothing over all bytes of a wide character.
COUNTS = ((CODES != 0) & (_BYTES & 0xC0 != 0x80)) + (((CODES != 0) & (_BYTES < 0xE0)) - 2 * WIDE.astype(np.int64) << 32)
FACTORS = tx.mix(np.arange(BANDS * BAND_SLOTS, dtype=np.uint64) + np.uint64(1 << 20)) | np.uint64(1)


def sketch(words: np.ndarray, weights: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """The lowest value (a random one by word and slot, over the word's weight) in each slot of each line, whose words begin at ``lines``."""
    out, share = np.empty((len(lines), len(FACTORS)), np.float32), 1 / weights
    product, value = np.empty(len(words), np.uint64), np.empty(len(words), np.float32)
    for slot, factor in enumerate(FACTORS):
        np.right_shift(np.multiply(words, factor, out=product), np.uint64(32), out=product)
        value[:] = product.view(np.int64)
        out[:, slot] = np.minimum.reduceat(np.multiply(value, share, out=value), lines)
    return out


def wide_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each wide character in the words: the number of its word, and a hash of it and the next two wide ones of that word."""
    at = np.flatnonzero(data >= 0xE0)
    at = at[WIDE[data[at]]]
    word = np.searchsorted(starts, at, "right") - 1
    inside = (word >= 0) & (at < ends[word])
    at, word = at[inside], word[inside]
    code = np.zeros(len(at) + 2, np.uint64)  # two more, of no word
    for k in range(4):
        own = data[np.minimum(at + k, len(data) - 1)]
        code[:-2] = code[:-2] << np.uint64(8) | np.where((k < 3) | (data[at] >= 0xF0), own, 0).astype(np.uint64)
    of, total = np.append(word, [-1, -1]), tx.mix(code[:-2])
    for k in (1, 2):
        total = tx.mix(total ^ np.where(of[k:k + len(at)] == word, code[k:k + len(at)], np.uint64(0)))
    return word, total


def slot_codes(lowest: np.ndarray) -> np.ndarray:
    """16 bits for each slot of a sketch, equal where the lowest values are."""
    return (tx.mix(lowest.view(np.uint32).astype(np.uint64)) >> np.uint64(48)).astype(np.uint16).view(np.int16)


def line_table(docs: DataFrame, id_column: str, text_column: str, min_words: int, min_chars: int) -> DataFrame:
    """(doc, line, hash, sketch, size) of every line of at least ``min_words`` words or ``min_chars`` characters in words.

    A sketch has a number for each band; size is in characters, single spaces included.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in tx.slices(batch.column(1)):
                starts, ends, rows = tx.find_words(data, offsets)
                hashes = tx.hash_words(data, starts, ends, CODES)
                breaks = np.flatnonzero(data == 10)
                before = np.searchsorted(breaks, offsets[:-1])  # line feeds ahead of each row
                line = np.searchsorted(breaks, starts) - before[rows]
                begins = tx.starts_of_runs(rows << 32 | line)
                lengths = np.diff(begins, append=len(rows))
                counts = np.add.reduceat(COUNTS[data], starts) if len(starts) else starts
                chars, narrow = counts & 0xFFFFFFFF, counts >> 32
                wanted = (lengths >= min_words) | (np.add.reduceat(chars, begins) >= min_chars if len(begins) else False)
                keep = np.repeat(wanted, lengths)
                begins, lengths = begins[wanted], lengths[wanted]
                if not len(begins):
                    continue
                own = np.cumsum(lengths) - lengths
                starts, ends, chars = starts[keep], ends[keep], chars[keep]
                words, weights = hashes[keep], np.clip(narrow[keep], 0.01, 16).astype(np.float32)
                place = np.arange(len(words)) - np.repeat(own, lengths)
                whole = tx.mix(np.add.reduceat(words * tx.powers(int(lengths.max()))[place], own))
                sizes = np.add.reduceat(chars + (chars > 0), own) - 1
                lowest = sketch(words, weights, own)
                word, runs = wide_runs(data, starts, ends)
                if len(word):
                    of = np.searchsorted(own, word, "right") - 1
                    first_runs = tx.starts_of_runs(of)
                    of = of[first_runs]
                    lowest[of] = np.minimum(lowest[of], sketch(runs, np.ones(len(runs), np.float32), first_runs))
                codes = slot_codes(lowest)
                sketches = pa.ListArray.from_arrays(np.arange(len(own) + 1, dtype=np.int32) * BANDS, pa.array(codes.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:last].take(pa.array(rows[begins])), pa.array(line[begins]), pa.array(whole.view(np.int64)),
                     sketches, pa.array(sizes)], ["doc", "line", "hash", "sketch", "size"])

    rows = docs.select(F.col(id_column).alias("doc"), F.col(text_column).cast("string").alias("text")).filter("doc is not null")
    return tx.small_batches(rows).mapInArrow(run, f"doc {rows.schema['doc'].dataType.simpleString()}, line bigint, hash bigint, sketch array<bigint>, size bigint")


def repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", similarity: float = 0.8, min_words: int = 5,
                   min_chars: int = 12) -> DataFrame:
    """(doc, lines): for every document, the numbers of its lines (from 0) that repeat an earlier one.

    Lines of fewer than ``min_words`` words and fewer than ``min_chars`` characters in them are left alone. Rows that repeat a document id stand for one document.
    """
    table = store(line_table(docs, id_column, text_column, min_words, min_chars), "lines")
    # Most lines occur once. Only the others are brought together, as sketches take much room.
    marked = mark_possible(table, store(table.groupBy("hash").agg(F.count("*").alias("n")).filter("n > 1").select("hash"), "repeated-hashes"))
    several = marked.filter("possible").groupBy("hash").agg(F.min(F.struct("doc", "line")).alias("first"), F.min("sketch").alias("sketch"), F.min("size").alias("size"))
    several = store(several, "repeated-lines")
    place = lambda doc, line: F.xxhash64(doc, F.col(line).cast("bigint")).alias("id")
    distinct = marked.filter("not possible").select("hash", F.struct("doc", "line").alias("first"), "sketch", "size").union(several)
    distinct = distinct.select("*", place("first.doc", "first.line"))

    shared = shared_buckets(store(possible_members(distinct.select("id", "sketch"), "sketch"), "members"))
    met = store(shared.select("id").distinct(), "met")
    texts = docs.select(F.col(id_column).alias("doc"), F.posexplode(F.split(F.col(text_column).cast("string"), "\n")).alias("line", "text"))
    texts = possible_matches(texts.select(place("doc", "line"), "text"), met).groupBy("id").agg(F.min("text").alias("text"))
    clean = lambda s: F.trim(F.regexp_replace(F.translate(F.lower(s), PUNCTUATION.decode(), ""), r"\s+", " "))
    contents = possible_matches(distinct.select("id", "sketch", "size"), met).join(texts, "id").withColumn("text", clean("text"))

    def likeness(rows: pa.Table, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """The number of equal slots, if there are enough, the sizes are close and this is the first band in which the lines meet."""
        size, slots = rows["size"].to_numpy(), rows["sketch"].combine_chunks().flatten().to_numpy().view(np.int16).reshape(len(rows), -1)
        close = np.minimum(size[x], size[y]) >= similarity * np.maximum(size[x], size[y])
        alike, x, y = np.zeros(len(x), np.int64), x[close], y[close]
        same = slots[x] == slots[y]
        first = same.reshape(-1, BANDS, BAND_SLOTS).all(2).argmax(1) == rows["band"].to_numpy()[x]
        alike[close] = same.sum(1) * first
        return np.where(alike >= FEWEST_EQUAL_SLOTS, alike, 0)

    def similar(rows: pa.Table, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return edits.similar_pairs(rows["text"].fill_null("").to_pylist(), rows["piece"].to_numpy(), x, y, round(1 - similarity, 6))

    groups = link_contents(shared, contents, likeness, similar)
    alike = groups.select("id").union(several.select(place("first.doc", "first.line")))
    labelled = possible_matches(distinct.select("id", "hash", "first"), alike).join(groups, "id", "left").select("hash", "first", F.coalesce("label", "id").alias("label"))
    kept = labelled.groupBy("label").agg(F.min("first").alias("kept"))
    keep = store(labelled.join(kept, "label").select("hash", "kept"), "kept-lines")
    extra = possible_matches(table.select("doc", "line", "hash"), keep.select("hash")).join(keep, "hash").filter(F.struct("doc", "line") != F.col("kept"))
    return extra.groupBy("doc").agg(F.collect_set("line").alias("lines"))


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", similarity: float = 0.8, min_words: int = 5,
                        min_chars: int = 12) -> DataFrame:
    """``docs`` without the lines that repeat, exactly or nearly, an earlier line of the corpus.

    Documents of which no word is left are dropped; documents that had none before stay, as do rows without an id.
    """
    repeated = store(repeated_lines(docs, id_column, text_column, similarity, min_words, min_chars), "repeated")

    left = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("lines", i.cast("bigint"))), "\n")
    rows = mark_possible(docs.select(F.struct("*").alias("document"), F.col(id_column).alias("doc")), repeated.select("doc"))
    rows = rows.withColumn("text", F.col("document")[text_column].cast("string"))
    cut = rows.filter("possible").join(repeated.hint("shuffle_hash"), "doc", "left").withColumn("text", F.when(F.col("lines").isNull(), F.col("text")).otherwise(left))
    cut = cut.filter(F.col("lines").isNull() | F.col("text").rlike(r"\S"))
    whole = rows.filter("not possible").select("document", "text").union(cut.select("document", "text"))
    return whole.select(*[(F.col("text") if c == text_column else F.col("document")[c]).alias(c) for c in docs.columns])
