"""What each filter of a chain removes, in every order in which the filters could run.

The state of a chain is the set of filters that have run. These sets form a lattice: an edge leads from a set to the
same set and one more filter, and an order of the filters is a path from the empty set to the full one. What a filter removes
depends only on its edge, so one table of edges answers for all orders. Counting the paths that reach an edge's start (forwards)
and that leave its end (backwards) says in how many orders the edge is walked, which weighs the edges into Shapley values.

Rows are counted once, by the set of filters they fail; everything after that works on a few numbers per part.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lockstep.llm import text as tx

SYMBOLS = np.isin(np.arange(256), list(b"#$%&*|"))


def measure_texts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The other columns of ``docs`` and n_chars, n_words, n_distinct_words, n_capitals (A to Z) and n_symbols (of ``#$%&*|``) of its text; NULL counts as empty."""
    others = [F.col(c) for c in docs.columns if c != text_column]
    counts = ["n_chars", "n_words", "n_distinct_words", "n_capitals", "n_symbols"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in tx.slices(batch.column(0)):
                count = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
                starts, ends, rows = tx.find_words(data, offsets)
                words = tx.hash_words(data, starts, ends)
                order = np.lexsort([words, rows])
                new = np.concatenate([[True], (np.diff(words[order]) != 0) | (np.diff(rows[order]) != 0)]) if len(rows) else np.zeros(0, bool)
                n_words, n_distinct = np.bincount(rows, minlength=last - first), np.bincount(rows[order][new], minlength=last - first)
                found = [count(data & 0xC0 != 0x80), n_words, n_distinct, count((data >= ord("A")) & (data <= ord("Z"))), count(SYMBOLS[data])]
                yield pa.RecordBatch.from_arrays([*[c.slice(first, last - first) for c in batch.columns[1:]], *[pa.array(c.astype(np.int64)) for c in found]],
                                                 [*batch.schema.names[1:], *counts])

    rows = docs.select(F.col(text_column).cast("string").alias("_text"), *others)
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[1:]] + [f"{c} bigint" for c in counts])
    return tx.small_batches(rows).mapInArrow(run, schema)


def orders_through_edges(n_filters: int) -> dict[tuple[int, int], int]:
    """For every edge (bits of the filters that have run, number of the next filter): how many orders walk it."""
    full = (1 << n_filters) - 1
    ahead, behind = [1] + [0] * full, [0] * full + [1]
    edges = [(state, i) for state in range(full) for i in range(n_filters) if not state >> i & 1]
    for state, i in edges:
        ahead[state | 1 << i] += ahead[state]
    for state, i in reversed(edges):
        behind[state] += behind[state | 1 << i]
    return {(state, i): ahead[state] * behind[state | 1 << i] for state, i in edges}


def audit_filters(rows: DataFrame, failures: dict[str, str], part: str, groups: dict[str, str]) -> DataFrame:
    """A row per part, order of the filters and step: what the step's filter removes from the rows of the part.

    ``failures`` names for each filter (by one letter) the boolean column that is true where a row fails it; NULL counts as
    passed. ``groups`` names further counts of removed rows and the boolean column each is restricted to. Returns ``part``,
    filter_order, step (from 1), kept (rows left after the step), removed, redundant (failing this filter, but removed earlier),
    unique_fails (failing this filter only), one column per group, and shapley: what the filter removes, summed over all orders.
    The table has n! * n rows per part, so it is meant for chains of a few filters. Without rows there are no parts.
    """
    letters, full = list(failures), (1 << len(failures)) - 1
    bits = [F.when(F.coalesce(F.col(column), F.lit(False)), 1 << i).otherwise(0) for i, column in enumerate(failures.values())]
    counted = {"n": F.lit(1), **{name: F.coalesce(F.col(column), F.lit(False)).cast("int") for name, column in groups.items()}}
    failed = rows.select(F.col(part), sum(bits[1:], bits[0]).alias("failed"), *[c.alias(name) for name, c in counted.items()])
    failed = failed.groupBy(part, "failed").agg(*[F.sum(c).alias(c) for c in counted])

    # How many rows pass all filters of each set.
    passed = F.filter(F.sequence(F.lit(0), F.lit(full)), lambda state: state.bitwiseAND(F.col("failed")) == 0)
    passing = failed.withColumn("state", F.explode(passed)).groupBy(part, "state").agg(*[F.sum(c).alias(c) for c in counted])
    of_state = F.map_from_entries(F.collect_list(F.struct("state", F.struct(*counted))))
    parts = failed.select(part).distinct().join(passing.groupBy(F.col(part).alias("_part")).agg(of_state.alias("passing")),
                                                F.col(part).eqNullSafe(F.col("_part")), "left").drop("_part")

    edges = orders_through_edges(len(letters))
    walked = F.array(*[F.struct(F.lit(state).alias("state"), F.lit(i).alias("filter"), F.lit(ways).alias("ways")) for (state, i), ways in edges.items()])
    left = lambda state, count="n": F.coalesce(F.col("passing")[state][count], F.lit(0))
    table = parts.select(part, "passing", F.explode(walked).alias("edge")).select(part, "passing", "edge.*").withColumn("own", F.expr("shiftleft(1, filter)"))
    after, own = F.col("state").bitwiseOR(F.col("own")), F.col("own")
    removed = left(F.col("state")) - left(after)
    table = table.select(
        part, "state", "filter", "ways", left(after).alias("kept"), removed.alias("removed"), (left(F.lit(0)) - left(own) - removed).alias("redundant"),
        (left(F.lit(full) - own) - left(F.lit(full))).alias("unique_fails"), *[(left(F.col("state"), name) - left(after, name)).alias(name) for name in groups])
    table = table.withColumn("shapley", F.sum(F.col("ways") * F.col("removed")).over(Window.partitionBy(part, "filter")))

    steps = [("".join(letters[i] for i in order), at + 1, sum(1 << i for i in order[:at]), order[at])
             for order in permutations(range(len(letters))) for at in range(len(letters))]
    steps = rows.sparkSession.createDataFrame(steps, "filter_order string, step int, state int, filter int")
    return table.join(F.broadcast(steps), ["state", "filter"]).select(
        part, "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *groups, "shapley")
