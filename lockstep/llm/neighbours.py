"""Nearest neighbours by inner product with a permutation index.

A few hundred rows serve as pivots. Every vector is represented by its nearest pivots in order; vectors that are close to each
other see the pivots in nearly the same order. Inverted files list, for each pivot, the vectors that have it among their nearest
and at which place. A query adds up, over the lists of its own pivots, how well the places agree (the footrule distance of the two
orders), and the vectors with the smallest distances are ranked again by their exact inner products.

Queries and rows are dealt into blocks, and every block of queries meets every block of rows in one task. So memory
is bounded by two blocks, whatever the size of either side.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PLACES = 64


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, places: int) -> np.ndarray:
    """The numbers of each vector's nearest pivots by angle, nearest first."""
    nearness = unit(vectors).astype(np.float32) @ pivots.T
    return np.argsort(-nearness, axis=1, kind="stable")[:, :places]


class InvertedFiles:
    """For each pivot, the vectors that have it among their nearest pivots, with a weight that falls with its place."""

    def __init__(self, orders: np.ndarray, n_pivots: int):
        self.size, self.places = orders.shape
        by_pivot = np.argsort(orders.ravel(), kind="stable")
        self.vectors = by_pivot // self.places
        self.weights = (self.places - by_pivot % self.places).astype(np.float32)
        self.bounds = np.searchsorted(orders.ravel()[by_pivot], np.arange(n_pivots + 1))

    def agreement(self, order: np.ndarray) -> np.ndarray:
        """A number per vector that is the larger, the smaller the footrule distance to ``order``.

        With weights w for places (0 for pivots not among the nearest), the distance is the sum of |w1 - w2|, and that is a constant
        less twice the sum of min(w1, w2), to which only shared pivots add.
        """
        total = np.zeros(self.size, np.float32)
        for place, pivot in enumerate(order):
            low, high = self.bounds[pivot], self.bounds[pivot + 1]
            total[self.vectors[low:high]] += np.minimum(self.weights[low:high], len(order) - place)
        return total


def search_block(rows: np.ndarray, row_ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, pivots: np.ndarray, k: int, share: float, least: int) -> pd.DataFrame:
    """The ``k`` best found rows of the block for each query."""
    places = min(PLACES, len(pivots))
    index = InvertedFiles(nearest_pivots(rows, pivots, places), len(pivots))
    n = min(len(rows), max(least, int(np.ceil(share * len(rows)))))
    found = []
    for query, own, order in zip(queries, query_ids, nearest_pivots(queries, pivots, places), strict=True):
        near = np.argpartition(-index.agreement(order), n - 1)[:n]
        near = near[row_ids[near] != own]
        score = rows[near] @ query
        if len(near) > 4 * k:
            near = near[best := score >= np.partition(score, len(score) - k)[len(score) - k]]
            score = score[best]
        top = np.lexsort((row_ids[near], -score))[:k]
        found.append(pd.DataFrame({"query_id": own, "vec_id": row_ids[near[top]], "score": score[top]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding", n_pivots: int = 256,
                       share: float = 0.1, least: int = 500, block_rows: int = 50_000, block_queries: int = 5_000) -> DataFrame:
    """(query_id, rank, id, score): for each query, the ``k`` vectors found with the largest inner products, itself left out.

    ``share`` of each block of rows, ``least`` at the least, is ranked again exactly. Ties go to the smaller id. Vectors that are NULL, empty, zero, or
    hold NULL or non-finite numbers take no part, nor do those whose length differs from the most common one; of rows that repeat an id, one stays.
    """
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    clean = lambda df: (df.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("v")).filter("id is not null and v is not null")
                        .filter(length.isNotNull() & (length > 0) & (length < float("inf"))).dropDuplicates(["id"]))
    rows, asked = clean(vectors), clean(queries)
    sizes = {r.n: r["count"] for r in rows.groupBy(F.size("v").alias("n")).count().collect()}
    width = max(sizes, key=lambda n: (sizes[n], n), default=0)
    rows, asked = rows.filter(F.size("v") == width), asked.filter(F.size("v") == width)
    chosen = [r.v for r in rows.orderBy(F.xxhash64("id"), "id").limit(n_pivots).collect()]
    pivots = unit(np.array(chosen)).astype(np.float32) if chosen else np.zeros((0, width), np.float32)
    row_blocks, query_blocks = (-(-n // size) or 1 for n, size in ((sizes.get(width, 0), block_rows), (asked.count(), block_queries)))

    block = lambda n: F.pmod(F.xxhash64(F.lit(3), "id"), F.lit(n)).cast("int")
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = asked.select("id", "v", block(query_blocks).alias("q"), spread(row_blocks).alias("r"))
    right = rows.select("id", "v", block(row_blocks).alias("r"), spread(query_blocks).alias("q"))

    def search(query: pd.DataFrame, row: pd.DataFrame) -> pd.DataFrame:
        if query.empty or row.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search_block(np.stack(row.v), row.id.to_numpy(), np.stack(query.v), query.id.to_numpy(), pivots, k, share, least)

    found = left.groupBy("q", "r").cogroup(right.groupBy("q", "r")).applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", F.col("vec_id").alias(id_column), "score")
