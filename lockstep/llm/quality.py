"""Text quality by positive-unlabelled learning.

Trusted good documents (the positives) and ordinary web text of unknown quality (the unlabelled
set) are enough to learn from; no document has to be marked as bad. A linear model minimises the
non-negative unbiased risk

    prior * mean_P loss(+1) + max(0, mean_U loss(-1) - prior * mean_P loss(-1))

so that the estimated risk on hidden negatives cannot fall below zero by overfitting. The share of
good text among the unlabelled (the class prior) is estimated first: a plain classifier of positives
against unlabelled text ranks both sets, and the prior is the ratio of their shares above the cut-off
where that ratio is lowest within its confidence bound.

Features say how the text is written, not what it says: the frequencies of neighbouring byte classes
(letters, capitals, digits, spaces, kinds of punctuation and symbols), the share of words that repeat
the word before them, and the length. They are computed over whole texts, in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.llm import text as tx
from lockstep.llm.sampling import sample_rows

BYTE_CLASSES = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\x0b\x0c", b"\n",
                b".", b",;:", b"!?", b"#*$%&", b"|<>[]{}", b"'\"()-_/@+=~^`\\"]
N_CLASSES = len(BYTE_CLASSES) + 1
CLASS_OF = np.full(256, N_CLASSES - 1, np.int64)
for _i, _members in enumerate(BYTE_CLASSES):
    CLASS_OF[list(_members)] = _i
N_FEATURES = N_CLASSES * N_CLASSES + 2


@dataclass
class QualityModel:
    """A linear scorer over standardised features; ``prior`` is the estimated share of good text."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability (0 to 1) that each row of features comes from a good document."""
        return sigmoid(standardise(features, self.mean, self.scale) @ self.weights + self.bias)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def standardise(x: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    return np.clip((x - mean) / scale, -5, 5)


def features(column: pa.Array) -> np.ndarray:
    """One row of ``N_FEATURES`` numbers per text; a NULL or empty text gives zeros."""
    out = np.zeros((len(column), N_FEATURES), np.float32)
    pairs = N_CLASSES * N_CLASSES
    for first, last, data, offsets in tx.slices(column):
        n = last - first
        classes, lengths = CLASS_OF[data], np.diff(offsets)
        row = np.repeat(np.arange(n), lengths)
        same = row[1:] == row[:-1]
        cell = (row[1:] * pairs + classes[:-1] * N_CLASSES + classes[1:])[same]
        counts = np.bincount(cell, minlength=n * pairs).reshape(n, pairs)
        out[first:last, :pairs] = np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))
        starts, ends, rows = tx.find_words(data, offsets)
        words = tx.hash_words(data, starts, ends)
        repeats = (words[1:] == words[:-1]) & (rows[1:] == rows[:-1])
        n_words = np.bincount(rows, minlength=n)
        out[first:last, pairs] = 10 * np.bincount(rows[1:][repeats], minlength=n) / np.maximum(n_words, 1)
        out[first:last, pairs + 1] = np.log1p(lengths)
    return out


def minimise(x: np.ndarray, gradient, steps: int = 400, rate: float = 0.05) -> tuple[np.ndarray, float]:
    """Adam over a linear model; ``gradient`` maps the scores of all rows to their derivatives."""
    w, m, v = np.zeros(x.shape[1] + 1), 0.0, 0.0
    for step in range(1, steps + 1):
        d = gradient(x @ w[:-1] + w[-1])
        g = np.append(x.T @ d, d.sum()) + 1e-4 * np.append(w[:-1], 0)
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return w[:-1], float(w[-1])


def estimate_prior(x: np.ndarray, positive: np.ndarray, confidence: float = 0.9) -> float:
    """Share of positives hidden among the unlabelled rows of ``x``.

    Half of the rows train a positive-against-unlabelled classifier, the other half is ranked.
    """
    held = np.arange(len(x)) % 2 == 0
    share = np.where(positive, 0.5 / max(1, (positive & ~held).sum()), 0.5 / max(1, (~positive & ~held).sum()))[~held]
    w, b = minimise(x[~held], lambda s: share * (sigmoid(s) - positive[~held]), steps=200)
    ranked = x[held] @ w + b
    p, u = np.sort(ranked[positive[held]]), np.sort(ranked[~positive[held]])
    if not len(p) or not len(u):
        return 0.5
    above_p = 1 - np.arange(len(p)) / len(p)
    above_u = 1 - np.searchsorted(u, p, "left") / len(u)
    slack = np.sqrt(np.log(4 / (1 - confidence)) / 2) * (1 / np.sqrt(len(p)) + 1 / np.sqrt(len(u)))
    best = np.argmin((above_u + slack) / above_p)
    return float(np.clip(above_u[best] / above_p[best], 0.01, 0.99))


def fit_features(x: np.ndarray, positive: np.ndarray, prior: float | None = None) -> QualityModel:
    """Fit on feature rows, of which ``positive`` marks the trusted ones; the rest are unlabelled.

    Without any trusted or any unlabelled row, the model gives every text the score 0.5.
    """
    if not positive.any() or positive.all():
        return QualityModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(N_FEATURES), 0.0, 0.5)
    mean, scale = x.mean(0), x.std(0) + 1e-2
    z = standardise(x, mean, scale)
    prior = estimate_prior(z, positive) if prior is None else prior
    n_p, n_u = positive.sum(), (~positive).sum()

    def gradient(s: np.ndarray) -> np.ndarray:
        p = sigmoid(s)
        negative_loss = np.logaddexp(0, s)
        hidden = np.where(positive, -prior * p / n_p, p / n_u)  # of mean_U loss(-1) - prior * mean_P loss(-1)
        if negative_loss[~positive].mean() < prior * negative_loss[positive].mean():
            return -hidden  # below zero: climb back instead of fitting further
        return np.where(positive, prior * (p - 1) / n_p, 0) + hidden

    w, b = minimise(z, gradient)
    return QualityModel(mean, scale, w, b, prior)


def document_features(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(id, features) of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array(features(batch.column(1)).ravel())
            offsets = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * N_FEATURES)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(offsets, values)], ["id", "features"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return tx.small_batches(rows).mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, features array<float>")


def fit(docs: DataFrame, trusted: DataFrame, id_column: str = "doc_id", text_column: str = "text",
        max_trusted: int = 10_000, max_unlabelled: int = 20_000, prior: float | None = None) -> QualityModel:
    """Learn from ``docs``; ``trusted`` lists the ids of documents known to be good.

    The model is fitted on about ``max_trusted`` of the trusted documents and ``max_unlabelled`` of all,
    chosen by a hash of their ids. The unlabelled sample may hold trusted documents as well, since it stands for
    the text as it is found.
    """
    good = trusted.select(F.col(id_column)).filter(F.col(id_column).isNotNull()).distinct()

    def sample(rows: DataFrame, size: int, seed: int) -> np.ndarray:
        rows = document_features(sample_rows(rows, id_column, size, seed), id_column, text_column).select("features").toLocalIterator()
        return np.array([np.array(r.features, np.float32) for r in rows], np.float32).reshape(-1, N_FEATURES)

    p = sample(docs.join(good, id_column, "left_semi"), max_trusted, 1)
    u = sample(docs, max_unlabelled, 2)
    return fit_features(np.vstack([p, u]), np.arange(len(p) + len(u)) < len(p), prior)


def score(docs: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, score) of every row of ``docs``, over its whole text; an empty or NULL text is scored like any other."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(features(batch.column(1))).astype(float))],
                                             [id_column, "score"])

    rows = docs.select(F.col(id_column), F.col(text_column).cast("string"))
    return tx.small_batches(rows).mapInArrow(run, f"`{id_column}` {rows.schema[0].dataType.simpleString()}, score double")


def keep_good(docs: DataFrame, model: QualityModel, at_least: float, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores ``at_least`` so much."""
    @F.pandas_udf("double")
    def score_of(text: pd.Series) -> pd.Series:
        return pd.Series(model.score(features(pa.Array.from_pandas(text, type=pa.string()))).astype(float))

    return tx.small_batches(docs).filter(score_of(F.col(text_column).cast("string")) >= at_least)
