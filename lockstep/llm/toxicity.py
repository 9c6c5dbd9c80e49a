"""Toxicity of texts whose insults may be disguised.

Writers hide words by look-alike characters ("1d10t"), spacing ("i d i o t", "i.d.i.o.t") and repetition ("idiooot"). Such text is
taken as the output of a noisy channel: every character could stand for itself, for the letters it looks like, for a gap between words
or for nothing, each at a cost. This gives a lattice of readings, and Viterbi decoding finds the cheapest one under a character
language model, learned from the letters of the whole corpus. Only words that show such signs are decoded; all others read as they are.

The restored text is scored by its words. Words and word beginnings that occur in toxic documents far more often than chance
explains carry a weight, and a small logistic model turns the weights found in a document into a score.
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
from lockstep.llm.quality import minimise, sigmoid
from lockstep.llm.sampling import sample_rows

#: Letters count 1 to 26, bytes of other alphabets 27 and the gap between words 0; the language model looks three back.
N_CLASSES = 28
CLASS_OF = np.zeros(256, np.int64)
CLASS_OF[ord("a"):ord("z") + 1] = CLASS_OF[ord("A"):ord("Z") + 1] = np.arange(1, 27)
CLASS_OF[128:] = 27
CONTEXTS = N_CLASSES ** 3
#: The letters that digits and symbols look like.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "*": "aeiou"}
SUBSTITUTE, GAP, DROP, DROP_GAP, DROP_DOUBLE, DROP_REPEATED = 1.5, 1.5, 3.0, 0.7, 3.0, 0.3
LONGEST_PIECE = 200
PREFIXES = (4, 5, 6, 7)


def marks(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


LETTER = CLASS_OF > 0
DISGUISE = marks("".join(LOOKALIKES))
FIRST, LAST = LETTER | marks("0123456789$@!|"), LETTER | marks("0123456789$@")


def count_letters(data: np.ndarray) -> np.ndarray:
    """How often each run of four classes ends in a letter, or in the gap after a word."""
    own = CLASS_OF[data]
    back = [np.concatenate([np.zeros(k, np.int64), own[:len(own) - k]]) if len(own) >= k else np.zeros(len(own), np.int64) for k in (1, 2, 3)]
    back[1][back[0] == 0] = 0
    back[2][back[1] == 0] = 0
    runs = ((back[2] * N_CLASSES + back[1]) * N_CLASSES + back[0]) * N_CLASSES + own
    return np.bincount(runs[(own > 0) | (back[0] > 0)], minlength=CONTEXTS * N_CLASSES)


def letter_costs(counts: np.ndarray) -> np.ndarray:
    """The cost (minus the log probability) of each class after each three; rare contexts lean on shorter ones."""
    share = np.full(N_CLASSES, 1 / N_CLASSES)
    for order in range(4):
        own = counts.reshape(-1, N_CLASSES ** order, N_CLASSES).sum(0)
        share = (own + 4 * np.tile(share.reshape(-1, N_CLASSES), (len(own) // max(1, share.size // N_CLASSES), 1))) / (own.sum(1, keepdims=True) + 4)
    return -np.log(share).ravel().astype(np.float32)


def learn_letters(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """The character language model of all texts: letter costs, as ``letter_costs`` gives them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CONTEXTS * N_CLASSES, np.int64)
        for batch in batches:
            for _, _, data, offsets in tx.slices(batch.column(0)):
                total += count_letters(np.insert(data, offsets[1:-1], 32))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(total[seen])], ["run", "n"])

    rows = tx.small_batches(docs.select(F.col(text_column).cast("string"))).mapInArrow(run, "run int, n bigint")
    found = rows.groupBy("run").agg(F.sum("n").alias("n")).toPandas()  # at most one row per run of four classes
    counts = np.zeros(CONTEXTS * N_CLASSES)
    counts[found["run"].to_numpy(np.int64)] = found["n"]
    return letter_costs(counts)


class Decoder:
    """Reads disguised words; remembers what it has read, the last ``memory`` to twice as many."""

    def __init__(self, costs: np.ndarray, memory: int = 100_000):
        self.costs, self.memory = costs.tolist(), memory
        self.recent: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def read(self, word: bytes) -> bytes:
        """The likeliest plain words, in lower case with single spaces."""
        known = self.recent.get(word)
        if known is None:
            known = self.older.get(word)
            if known is None:
                known = b" ".join(b"".join(self._decode(word[at:at + LONGEST_PIECE]) for at in range(0, len(word), LONGEST_PIECE)).split())
            if len(self.recent) >= self.memory:
                self.older, self.recent = self.recent, {}
            self.recent[word] = known
        return known

    def _decode(self, word: bytes) -> bytes:
        """Viterbi over the lattice of readings; a state is the last three letters."""
        costs, ways = self.costs, {0: (0.0, None)}
        for at, byte in enumerate(word):
            letter, character = CODE[byte], chr(byte)
            same = at > 0 and word[at - 1] == byte
            repeated = same and (at > 1 and word[at - 2] == byte or at + 1 < len(word) and word[at + 1] == byte)
            if letter:
                readings = ((letter, byte, 0.0),)
                drop = DROP_REPEATED if repeated else DROP_DOUBLE if same else None
            else:
                readings = READINGS.get(character, ((0, 32, 0.0),))
                drop = DROP_REPEATED if same else DROP if character in LOOKALIKES else DROP_GAP
            after: dict[int, tuple] = {}
            for state, way in ways.items():
                if drop is not None:
                    cost = way[0] + drop
                    if state not in after or cost < after[state][0]:
                        after[state] = (cost, way[1])
                for code, shown, cost in readings:
                    if code or state:  # a second gap says nothing
                        cost += way[0] + costs[state * N_CLASSES + code]
                    else:
                        cost += way[0]
                    to = (state * N_CLASSES + code) % CONTEXTS if code else 0
                    if to not in after or cost < after[to][0]:
                        after[to] = (cost, (shown, way[1]))
            ways = after
        _, shown = min(((way[0] + (costs[state * N_CLASSES] if state else 0), way[1]) for state, way in ways.items()), key=lambda way: way[0])
        out = bytearray()
        while shown:
            out.append(shown[0])
            shown = shown[1]
        return bytes(reversed(out))


CODE = CLASS_OF.tolist()
READINGS = {c: ((0, 32, GAP), *((int(CLASS_OF[ord(x)]), ord(x), SUBSTITUTE) for x in letters)) for c, letters in LOOKALIKES.items()}


def disguised(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, rows) of the stretches of a run of rows that may hide words.

    These are words with look-alike characters among letters, with a letter three times in a row or with letters set apart by
    punctuation, and three or more single characters in a row.
    """
    starts, ends, rows = tx.find_words(data, offsets)
    first, last = np.flatnonzero(FIRST[data]), np.flatnonzero(LAST[data])
    if not len(first) or not len(last):
        return starts[:0], ends[:0], rows[:0]
    begin = first[np.minimum(np.searchsorted(first, starts), len(first) - 1)]
    end = last[np.maximum(np.searchsorted(last, ends) - 1, 0)] + 1
    real = (begin >= starts) & (begin < end) & (end <= ends)
    starts, ends, rows = begin[real], end[real], rows[real]
    total = lambda flags: np.concatenate([[0], np.cumsum(flags)])
    between = lambda sums: sums[ends] - sums[starts]
    letter, lower = LETTER[data], tx.LOWER[data]
    letters, signs = between(total(letter)), between(total(DISGUISE[data]))
    again = np.zeros(len(data), bool)
    again[2:] = letter[2:] & (data[2:] < 128) & (lower[2:] == lower[1:-1]) & (lower[1:-1] == lower[:-2])
    alone = letter.copy()
    alone[1:] &= ~letter[:-1]
    alone[:-1] &= ~letter[1:]
    hidden = (letters > 0) & ((signs > 0) | (between(total(again)) > 0) | (between(total(alone)) >= 3))
    single = ends - starts == 1
    runs = np.flatnonzero(np.concatenate([[True], (single[1:] != single[:-1]) | (rows[1:] != rows[:-1])])) if len(rows) else np.zeros(0, np.int64)
    lengths = np.diff(runs, append=len(rows))
    spelled = single[runs] & (lengths >= 3) & (np.add.reduceat(letters, runs) > 0) if len(runs) else np.zeros(0, bool)
    inside = np.repeat(spelled, lengths)
    starts_of, ends_of = np.append(starts[hidden & ~inside], starts[runs[spelled]]), np.append(ends[hidden & ~inside], ends[(runs + lengths - 1)[spelled]])
    rows_of = np.append(rows[hidden & ~inside], rows[runs[spelled]])
    order = np.argsort(starts_of)
    return starts_of[order], ends_of[order], rows_of[order]


def restored_words(data: np.ndarray, offsets: np.ndarray, decoder: Decoder) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(bytes, starts, ends, rows) of all words, runs of letters, after disguised ones are read."""
    starts, ends, rows = disguised(data, offsets)
    lower = tx.LOWER[data]
    read = [decoder.read(b" ".join(lower[a:b].tobytes().split())) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
    mask = np.zeros(len(data) + 1, np.int64)
    np.add.at(mask, starts, 1)
    np.add.at(mask, ends, -1)
    plain = np.where(np.cumsum(mask[:-1]) > 0, np.uint8(32), np.where(LETTER[data], lower, np.uint8(32)))
    sizes = np.fromiter(map(len, read), np.int64, len(read))
    all_data = np.concatenate([plain, np.frombuffer(b"".join(read), np.uint8)])
    bounds = np.concatenate([offsets, len(plain) + np.cumsum(sizes)])
    starts, ends, of = tx.find_words(all_data, bounds)
    return all_data, starts, ends, np.concatenate([np.arange(len(offsets) - 1), rows])[of]


def word_features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A row of hashes per word: of all of it and of its first 4 to 7 bytes (0 where it is no longer than that)."""
    out = np.zeros((len(starts), 1 + len(PREFIXES)), np.uint64)
    out[:, 0] = tx.hash_words(data, starts, ends)
    for i, n in enumerate(PREFIXES, 1):
        longer = np.flatnonzero(ends - starts > n)
        out[longer, i] = tx.mix(tx.hash_words(data, starts[longer], starts[longer] + n))
    return out


@dataclass
class ToxicityModel:
    """Letter costs to read with, weights by hash of a word or word beginning, and the model over what they add up to."""

    letters: np.ndarray
    hashes: np.ndarray
    weights: np.ndarray
    slope: np.ndarray
    bias: float

    def evidence(self, column: pa.Array, decoder: Decoder) -> np.ndarray:
        """Per text: the sum and maximum of its distinct words' weights, their number, and the sum as a share of all distinct words."""
        out = np.zeros((len(column), 4))
        for first, last, data, offsets in tx.slices(column):
            features, rows = distinct_words(data, offsets, decoder)
            if not len(rows) or not len(self.hashes):
                continue
            at = np.minimum(np.searchsorted(self.hashes, features), len(self.hashes) - 1)
            weights = np.where(self.hashes[at] == features, self.weights[at], 0).max(1)
            n = last - first
            total = np.bincount(rows, weights, n)
            highest = np.zeros(n)
            np.maximum.at(highest, rows, weights)
            out[first:last] = np.column_stack([np.log1p(total), highest, np.log1p(np.bincount(rows, weights > 0, n)),
                                               10 * total / np.maximum(np.bincount(rows, minlength=n), 1)])
        return out

    def score(self, column: pa.Array, decoder: Decoder) -> np.ndarray:
        return sigmoid(self.evidence(column, decoder) @ self.slope + self.bias)


def distinct_words(data: np.ndarray, offsets: np.ndarray, decoder: Decoder) -> tuple[np.ndarray, np.ndarray]:
    """(feature hashes, row) of each distinct restored word of each row."""
    data, starts, ends, rows = restored_words(data, offsets, decoder)
    features = word_features(data, starts, ends)
    order = np.lexsort([features[:, 0], rows])
    features, rows = features[order], rows[order]
    new = np.concatenate([[True], (features[1:, 0] != features[:-1, 0]) | (rows[1:] != rows[:-1])]) if len(rows) else np.zeros(0, bool)
    return features[new], rows[new]


def count_features(docs: DataFrame, letters: np.ndarray) -> DataFrame:
    """(feature, toxic, clean): in how many toxic and clean texts of ``docs`` (text, toxic) each word and word beginning occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(letters)
        for batch in batches:
            labels = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
            for first, last, data, offsets in tx.slices(batch.column(0), 1 << 22):
                features, rows = distinct_words(data, offsets, decoder)
                rows = np.repeat(rows, features.shape[1])
                features = features.ravel()
                order = np.lexsort([rows, features])
                features, rows = features[order], rows[order]
                new = np.concatenate([[True], (features[1:] != features[:-1]) | (rows[1:] != rows[:-1])]) if len(rows) else np.zeros(0, bool)
                new &= features != 0
                features, toxic = features[new], labels[first:last][rows[new]]
                own = tx.starts_of_runs(features)
                if len(own):
                    yes = np.add.reduceat(toxic, own)
                    yield pa.RecordBatch.from_arrays([pa.array(features[own].view(np.int64)), pa.array(yes), pa.array(np.diff(own, append=len(features)) - yes)],
                                                     ["feature", "toxic", "clean"])

    rows = tx.small_batches(docs).mapInArrow(run, "feature bigint, toxic bigint, clean bigint")
    return rows.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic",
        corpus: DataFrame | None = None, max_toxic: int = 10_000, max_clean: int = 20_000, max_features: int = 50_000) -> ToxicityModel:
    """Learn from the documents that ``labels`` (id, 0 or 1) marks.

    The language model reads all of ``corpus`` (``docs`` unless given). Weights come from about ``max_toxic`` toxic and ``max_clean``
    clean labels, chosen by a hash of their ids (those without a document in ``docs`` fall away): three quarters to find weights, the rest to fit the score. Without
    documents of both kinds every text scores the share of toxic ones (0 if none is labelled).
    """
    letters = learn_letters(docs if corpus is None else corpus, text_column)
    marked = labels.filter(F.col(label_column).isin(0, 1)).groupBy(id_column).agg(F.max(label_column).alias("toxic"))
    chosen = sample_rows(marked.filter("toxic = 1"), id_column, max_toxic, 3).union(sample_rows(marked.filter("toxic = 0"), id_column, max_clean, 3))
    sample = docs.select(F.col(id_column), F.col(text_column).cast("string").alias("text")).join(F.broadcast(chosen), id_column)  # bounded by the sample's size
    kept_back = F.pmod(F.xxhash64(F.lit(4), F.col(id_column)), F.lit(4)) == 0
    learned = sample.filter(~kept_back).select("text", F.col("toxic").cast("int").alias("toxic"))
    sizes = {r.toxic: r["count"] for r in learned.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    empty = ToxicityModel(letters, np.zeros(0, np.uint64), np.zeros(0), np.zeros(4), -30.0 if not n_toxic else 30.0)
    if not n_toxic or not n_clean:
        return empty

    # A word counts if so many toxic documents among those that hold it are less likely than one in a million by chance.
    share = n_toxic / (n_toxic + n_clean)
    seen = F.col("toxic") + F.col("clean")
    surprise = F.col("toxic") * F.log(F.col("toxic") / seen / share) + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / seen / (1 - share))).otherwise(0)
    weight = F.log((F.col("toxic") + 0.5) / (n_toxic + 1) / ((F.col("clean") + 0.5) / (n_clean + 1)))
    telling = (count_features(learned, letters).filter((F.col("toxic") > 2) & (F.col("toxic") / seen > share)).select("feature", weight.alias("weight"), surprise.alias("surprise"))
               .filter("surprise > 9 and weight > 0.7").orderBy(F.desc("surprise"), "feature").limit(max_features).toPandas())
    hashes = telling["feature"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    model = ToxicityModel(letters, hashes[order], telling["weight"].to_numpy(float)[order], np.zeros(4), 0.0)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(letters)
        for batch in batches:
            found = model.evidence(batch.column(0), decoder)
            yield pa.RecordBatch.from_arrays([*[pa.array(found[:, i]) for i in range(4)], batch.column(1)], ["a", "b", "c", "d", "toxic"])

    rest = sample.filter(kept_back).select("text", F.col("toxic").cast("int").alias("toxic"))
    found = tx.small_batches(rest).mapInArrow(weigh, "a double, b double, c double, d double, toxic int").toPandas()
    x, toxic = found[["a", "b", "c", "d"]].to_numpy(float), found["toxic"].to_numpy(float)
    if len(set(toxic)) < 2:
        return ToxicityModel(letters, model.hashes, model.weights, np.array([0, 1.0, 0, 0]), -3.0)
    model.slope, model.bias = minimise(x, lambda s: (sigmoid(s) - toxic) / len(x), steps=1500)
    return model


def score(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, score) of every row of ``docs``, over its whole text; an empty or NULL text is scored like any other."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(model.letters)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(batch.column(1), decoder))], [id_column, "score"])

    rows = docs.select(F.col(id_column), F.col(text_column).cast("string"))
    return tx.small_batches(rows).mapInArrow(run, f"`{id_column}` {rows.schema[0].dataType.simpleString()}, score double")


def restore(docs: DataFrame, letters: np.ndarray, text_column: str = "text") -> DataFrame:
    """``docs`` with every disguised word of the text replaced by its plain reading; NULL stays NULL."""
    @F.pandas_udf("string")
    def plain(texts: pd.Series) -> pd.Series:
        decoder, out = Decoder(letters), []
        for text in texts:
            data = np.frombuffer((text or "").encode(), np.uint8)
            starts, ends, _ = disguised(data, np.array([0, len(data)]))
            parts, at = [], 0
            for a, b in zip(starts.tolist(), ends.tolist(), strict=True):
                parts += [data[at:a].tobytes(), decoder.read(b" ".join(tx.LOWER[data[a:b]].tobytes().split()))]
                at = b
            out.append(None if text is None else b"".join([*parts, data[at:].tobytes()]).decode(errors="replace"))
        return pd.Series(out, dtype=object)

    return tx.small_batches(docs).withColumn(text_column, plain(F.col(text_column).cast("string")))
