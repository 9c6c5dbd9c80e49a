"""Quality rules whose cut-offs carry a guarantee against rejecting good text.

Each rule is a statistic of a document that is high for bad text. Nine tenths of the documents known to be good are the holdout. For every stratum (say,
language) the cut-offs of all rules are tightened together, step by step, and the strictest step is taken for which an exact
binomial test still shows that the rules together reject at most a given share of good documents. How fast each rule is tightened
depends on how its values spread among the other tenth, never on the holdout, so trying the steps in order until the
first failure needs no further correction; only the error probability is split, between strata (Bonferroni). A stratum with too few
good documents to prove anything (about 240 for four strata) rejects nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import lgamma, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockstep.llm import text as tx

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
WINDOW = 3
LINE_CODES = tx.mix(np.arange(256, dtype=np.uint64) + np.uint64(7))
LINE_CODES[10] = 0
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Cut-offs tried, as distances above the median in units of the upper quartile's distance from it.
STEP = 0.97
DISTANCES = [1000 * STEP ** i for i in range(227)]  # down to about 1
#: Units are at least so large, or a single repeated passage or line in a good document would hold up the other rules.
LEAST_SPREAD = {"symbols": 0.002, "symbols_per_word": 0.01, "repeated_words": 0.02, "repeated_lines": 0.05, "long_words": 0.02}


def repeated(keys: np.ndarray) -> np.ndarray:
    """Marks the entries whose key occurs more than once."""
    order = np.argsort(keys)
    first = tx.starts_of_runs(keys[order])
    out = np.empty(len(keys), bool)
    out[order] = np.repeat(np.diff(first, append=len(keys)) > 1, np.diff(first, append=len(keys)))
    return out


def count_text(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The ``COUNTS`` of each row of a run of rows (see ``text.slices``)."""
    n, row_of = len(offsets) - 1, lambda at: np.searchsorted(offsets, at, "right") - 1
    starts, ends, rows = tx.find_words(data, offsets)
    per_row = lambda at, weights=None: np.bincount(at, weights, minlength=n).astype(np.int64)
    inside = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[offsets])
    n_words, chars = per_row(rows), inside(~tx.SPACE[data] & (data & 0xC0 != 0x80))

    salt = tx.mix(rows.astype(np.uint64))
    hashes, covered = tx.hash_words(data, starts, ends), np.zeros(len(rows), bool)
    windows = max(0, len(rows) - WINDOW + 1)
    if windows:
        keys = salt[:windows]
        for k in range(WINDOW):
            keys = tx.mix(keys ^ hashes[k:k + windows])
        whole = np.flatnonzero(rows[:windows] == rows[WINDOW - 1:])
        again = whole[repeated(keys[whole])]
        for k in range(WINDOW):
            covered[again + k] = True

    breaks = np.flatnonzero(data == 10)
    begin = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    begin = begin[begin < len(data)]
    end = np.append(begin[1:], len(data))
    full = data[begin] != 10  # not an empty line
    begin, end = begin[full], end[full]
    duplicates = np.zeros(n, np.int64)
    if len(begin):
        spoken = np.searchsorted(starts, end) > np.searchsorted(starts, begin)
        line_rows = row_of(begin)
        keys = tx.mix(tx.hash_words(data, begin, end, LINE_CODES) ^ tx.mix(line_rows.astype(np.uint64)))[spoken]
        line_rows = line_rows[spoken]
        if len(keys):
            duplicates = per_row(line_rows) - per_row(line_rows[np.unique(keys, return_index=True)[1]])
    return [n_words, chars, inside(SYMBOLS[data]), duplicates, per_row(rows[covered])]


def measure(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", stratum_column: str = "lang") -> DataFrame:
    """(id, stratum, counts...) of every row, over its whole text; NULL counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in tx.slices(batch.column(2)):
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:last], batch.column(1)[first:last], *map(pa.array, count_text(data, offsets))],
                                                 [id_column, "stratum", *COUNTS])

    rows = docs.select(F.col(id_column), F.col(stratum_column).cast("string").alias("stratum"), F.col(text_column).cast("string"))
    return tx.small_batches(rows).mapInArrow(run, f"`{id_column}` {rows.schema[0].dataType.simpleString()}, stratum string, " + ", ".join(f"{c} bigint" for c in COUNTS))


def rule_statistics() -> dict[str, Column]:
    """The rules: shares from 0 to 1, higher for worse text."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {"symbols": F.col("n_symbols") / chars, "symbols_per_word": F.least(F.col("n_symbols") / words, F.lit(1.0)),
            "repeated_words": F.col("n_repeat_words") / words, "repeated_lines": F.col("n_dup_lines") / (F.col("n_dup_lines") + 5),
            "long_words": F.greatest(1 - 8 * words / chars, F.lit(0.0))}


def at_most(rejected: int, good: int, share: float, error: float) -> bool:
    """Whether ``rejected`` of ``good`` documents prove a rejected share of at most ``share``, but for probability ``error``.

    That is, whether the exact (Clopper-Pearson) upper bound lies at or below ``share``.
    """
    if rejected >= good * share:
        return False
    term = lambda k: lgamma(good + 1) - lgamma(k + 1) - lgamma(good - k + 1) + k * log(share) + (good - k) * log1p(-share)
    terms = np.array([term(k) for k in range(rejected + 1)])
    return bool(terms.max() + log(np.exp(terms - terms.max()).sum()) <= log(error))


def choose_cutoffs(measured: DataFrame, good: DataFrame, id_column: str = "doc_id", most_rejected: float = 0.02, error: float = 0.05) -> dict:
    """{(stratum, rule): cut-off}, from the documents whose ids are in ``good``. Where there is no entry, nothing is rejected.

    All rules of a stratum together reject at most the share ``most_rejected`` of good documents, but for probability ``error``.
    """
    rules, sets_pace = rule_statistics(), F.pmod(F.xxhash64(F.lit("pace"), F.col(id_column)), F.lit(10)) == 0
    known = measured.join(good.select(id_column).distinct(), id_column, "left_semi")
    spreads = known.filter(sets_pace).groupBy(F.col("stratum").alias("of")).agg(
        *[F.percentile_approx(value, [0.5, 0.75]).alias(name) for name, value in rules.items()])
    spread = {r["of"]: {name: (r[name][0], max(r[name][1] - r[name][0], LEAST_SPREAD[name])) for name in rules} for r in spreads.toLocalIterator()}
    unknown = {name: (0.0, LEAST_SPREAD[name]) for name in rules}
    scales = measured.sparkSession.createDataFrame(
        [(stratum, *[x for name in rules for x in own[name]]) for stratum, own in spread.items()],
        "of string, " + ", ".join(f"{name}_middle double, {name}_spread double" for name in rules))
    holdout = known.filter(~sets_pace).join(F.broadcast(scales), F.col("stratum").eqNullSafe(F.col("of")), "left")
    scaled = [(value - F.coalesce(f"{name}_middle", F.lit(unknown[name][0]))) / F.coalesce(f"{name}_spread", F.lit(unknown[name][1])) for name, value in rules.items()]
    # The number of the first step at which some rule rejects the document.
    farthest = F.greatest(*scaled)
    level = F.when(farthest <= DISTANCES[-1], len(DISTANCES)).otherwise(F.greatest(F.floor(F.log(farthest / DISTANCES[0]) / F.log(F.lit(STEP))) + 1, F.lit(0)))
    found: dict = {}
    for r in holdout.groupBy("stratum", level.cast("int").alias("level")).count().toLocalIterator():
        found.setdefault(r.stratum, np.zeros(len(DISTANCES) + 1, np.int64))[min(r.level, len(DISTANCES))] += r["count"]
    cutoffs = {}
    for stratum, counts in found.items():
        for distance, rejected in zip(DISTANCES, np.cumsum(counts[:-1]).tolist(), strict=True):
            if not at_most(rejected, int(counts.sum()), most_rejected, error / len(found)):
                break
            cutoffs |= {(stratum, name): middle + distance * width for name, (middle, width) in spread.get(stratum, unknown).items()}
    return cutoffs


def apply_cutoffs(measured: DataFrame, cutoffs: dict) -> DataFrame:
    """``measured`` with a column ``passes``: no rule is above its stratum's cut-off."""
    broken = F.lit(False)
    for name, value in rule_statistics().items():
        for (stratum, rule), cutoff in cutoffs.items():
            if rule == name:
                broken = broken | (F.col("stratum").eqNullSafe(F.lit(stratum)) & (value > cutoff + 1e-6))
    return measured.withColumn("passes", ~broken)
