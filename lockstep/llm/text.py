"""Vectorised helpers over Arrow text columns: rows as bytes, words, word hashes.

Words are runs of bytes other than ASCII white space, which in UTF-8 is the same as splitting the
text on space, tab, line feed, vertical tab, form feed and carriage return. Hashes are 64 bits wide
and depend on nothing but the bytes, so they agree between tasks, runs and machines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
SLICE_BYTES = 1 << 20
_SOLID = (~SPACE).astype(np.uint8).tobytes()
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE) | 1, -1, 1 << 64))
_powers: dict[np.uint64, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit (a bijection)."""
    x = x + _BASE
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_codes(fold_case: bool = False, ignored: bytes = b"") -> np.ndarray:
    """A 64-bit code per byte value for ``hash_words``; white space and ``ignored`` bytes count nothing."""
    codes = mix(np.arange(256, dtype=np.uint64) + np.uint64(1))
    if fold_case:
        codes = codes[LOWER]
    codes[SPACE] = 0
    codes[list(ignored)] = 0
    return codes


PLAIN = byte_codes()


def small_batches(rows: DataFrame) -> DataFrame:
    """``rows``, after setting its session to hand Python 1,000 rows at a time: texts may be long, and the default is ten times as many."""
    rows.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return rows


def powers(n: int, base: np.uint64 = _BASE | np.uint64(1)) -> np.ndarray:
    """At least the first ``n`` powers of an odd constant, modulo 2**64."""
    known = _powers.get(base, ())
    if len(known) < n:
        size = max(n, 2 * len(known), 4096)
        known = _powers[base] = np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, base)]), dtype=np.uint64)
    return known


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``max_bytes``; NULL counts as empty.

    Yields (first row, row after the last, bytes, offsets): row ``i`` of the run holds
    ``bytes[offsets[i]:offsets[i + 1]]``. A single longer row is a run of its own.
    """
    if not len(column):
        return
    column = column.fill_null("").cast(pa.large_string())
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer and data_buffer.size else np.empty(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1)
        yield at, to, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
        at = to


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, rows) of every word of a run of rows; a word never crosses rows."""
    solid = np.frombuffer(data.tobytes().translate(_SOLID), bool)
    before = np.concatenate([[False], solid[:-1]]) if len(data) else solid.copy()
    after = np.concatenate([solid[1:], [False]]) if len(data) else solid.copy()
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    before[edges] = False
    after[edges[1:] - 1] = False
    starts = np.flatnonzero(solid & ~before)
    ends = np.flatnonzero(solid & ~after) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = PLAIN) -> np.ndarray:
    """A 64-bit hash of each word, worked out over bounded stretches of the bytes."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + SLICE_BYTES, "right")))
        first, own = starts[at], starts[at:to] - starts[at]
        values = codes[data[first:ends[to - 1]]]
        values *= powers(len(values))[:len(values)]
        out[at:to] = mix(np.add.reduceat(values, own) * powers(len(values), _INVERSE)[own])  # so that powers count from each word's start
        at = to
    return out


def starts_of_runs(keys: np.ndarray) -> np.ndarray:
    """Positions at which a new value begins in an array whose equal values stand together."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
