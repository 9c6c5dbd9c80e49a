"""Language identification with spans, for texts that may switch between languages.

Each language has a table of byte trigram frequencies within words, counted over all its training text. The script of a word's
letters leaves only the languages written in it; among those, the trigrams score the word. The best labelling of a whole text
maximises the sum of its words' scores less a penalty for every switch of language (Viterbi), so that single odd words don't
count as another language, but longer passages do.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.llm import text as tx

BUCKETS = 1 << 15
SWITCH_PENALTY = 25.0
#: First UTF-8 bytes of letters by script: Latin, Greek, Cyrillic, Hebrew, Arabic, Indic and Thai, Japanese kana, Chinese, Korean, Armenian.
SCRIPTS = [[*range(65, 91), *range(97, 123), *range(0xC3, 0xCB)], [0xCE, 0xCF], [0xD0, 0xD1, 0xD2, 0xD3], [0xD7], [0xD8, 0xD9, 0xDA, 0xDB],
           [0xE0], [0xE3], [0xE4, 0xE5, 0xE6, 0xE7, 0xE8, 0xE9], [0xEA, 0xEB, 0xEC, 0xED], [0xD4, 0xD5, 0xD6], []]
SCRIPT_OF = np.zeros(256, np.uint16)  # one bit per script; 0: not a letter, or one of the last script, which takes all other letters
for _i, _first in enumerate(SCRIPTS):
    SCRIPT_OF[_first] = 1 << _i
OTHER = 1 << len(SCRIPTS) - 1
UNSURE = (SCRIPT_OF == 0) & (np.arange(256) >= 0xC2)
#: Bytes as the trigrams see them: lower case, and all but letters as word ends.
SEEN = tx.LOWER.copy()
SEEN[:128][~np.isin(np.arange(128), [*range(65, 91), *range(97, 123)])] = 32


@dataclass
class LanguageModel:
    """``scores``: log frequency by trigram bucket and language; ``scripts``: the scripts (bits) each language is written in."""

    languages: list[str]
    scores: np.ndarray
    scripts: np.ndarray


def scripts_of(data: np.ndarray) -> np.ndarray:
    """The script (bit) of the letter that begins at each byte, or 0."""
    out, at = SCRIPT_OF[data], np.flatnonzero(UNSURE[data])
    if len(at):
        code = np.zeros(len(at), np.int64)
        for k in range(4):
            code = code << 8 | data[np.minimum(at + k, len(data) - 1)]
        codes, which = np.unique(code, return_inverse=True)
        letter = np.array([int(c).to_bytes(4, "big").decode(errors="replace")[0].isalpha() for c in codes])
        out[at[letter[which]]] = OTHER
    return out


def trigrams(data: np.ndarray) -> np.ndarray:
    """The bucket of the trigram around each byte."""
    seen = SEEN[data].astype(np.uint32)
    before, after = np.concatenate([[32], seen[:-1]]), np.concatenate([seen[1:], [32]])
    code = before.astype(np.uint32) << 16 | seen << 8 | after.astype(np.uint32)
    return (code * np.uint32(2654435769) >> np.uint32(17)).astype(np.int64)


def learn(docs: DataFrame, language_column: str = "lang", text_column: str = "text") -> LanguageModel:
    """Learn every language that ``docs`` marks, from all its text. Rows without text or language teach nothing.

    Tasks count before anything is shuffled; the driver gets 2**15 counts per language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: list[str] = []
        totals = np.zeros((0, BUCKETS + len(SCRIPTS)), np.int64)
        for batch in batches:
            for first, last, data, offsets in tx.slices(batch.column(1)):
                encoded = batch.column(0)[first:last].dictionary_encode()
                own = encoded.dictionary.to_pylist()
                names += [x for x in own if x not in names]
                totals = np.vstack([totals, np.zeros((len(names) - len(totals), totals.shape[1]), np.int64)])
                language = np.array([names.index(x) for x in own])[encoded.indices.to_numpy(zero_copy_only=False)]
                of = np.repeat(language, np.diff(offsets))
                letter = SEEN[data] != 32
                totals[:, :BUCKETS] += np.bincount(of[letter] * BUCKETS + trigrams(data)[letter], minlength=len(names) * BUCKETS).reshape(-1, BUCKETS)
                script = scripts_of(data)
                for i in range(len(SCRIPTS)):
                    totals[:, BUCKETS + i] += np.bincount(of[script == 1 << i], minlength=len(names))
        for name, counts in zip(names, totals, strict=True):
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(counts[at])], ["lang", "bucket", "n"])

    rows = docs.select(F.col(language_column).cast("string"), F.col(text_column).cast("string")).dropna()
    counted = tx.small_batches(rows).mapInArrow(count, "lang string, bucket bigint, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counted.lang.unique())
    counts = np.zeros((BUCKETS + len(SCRIPTS), len(languages)))
    counts[counted.bucket, [languages.index(x) for x in counted.lang]] = counted.n
    grams, scripts = counts[:BUCKETS] + 0.5, counts[BUCKETS:]
    used = (scripts >= 0.01 * np.maximum(scripts.sum(0), 1)) * (1 << np.arange(len(SCRIPTS)))[:, None]
    return LanguageModel(languages, np.log(grams / grams.sum(0)).astype(np.float32), used.sum(0).astype(np.int64))


def word_scores(model: LanguageModel, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(scores by word and language, letters by word); a script that none of the languages uses tells nothing."""
    letter = SEEN[data] != 32
    scores = np.add.reduceat(np.where(letter[:, None], model.scores[trigrams(data)], 0), starts, axis=0)
    scripts = scripts_of(data)
    script = np.bitwise_or.reduceat(scripts, starts).astype(np.int64)
    fits = (script[:, None] & model.scripts) != 0
    known = fits.any(1)
    scores[~known] = 0
    scores[known] -= np.where(fits[known], 0, 1000).astype(np.float32)
    return scores, np.add.reduceat(scripts != 0, starts, dtype=np.int64)


def viterbi(scores: np.ndarray, begins: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of every word; texts are worked through side by side, word by word."""
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = begins[order], lengths[order]
    back = np.zeros(scores.shape, np.min_scalar_type(scores.shape[1]))
    value = scores[begins].astype(float)
    active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=1)), "left")  # texts longer than each step
    for step in range(1, lengths.max(initial=1)):
        n = active[step]
        best = value[:n].argmax(1)
        change = value[np.arange(n), best][:, None] - penalty > value[:n]
        back[begins[:n] + step] = np.where(change, best[:, None], np.arange(scores.shape[1]))
        value[:n] = np.where(change, value[np.arange(n), best][:, None] - penalty, value[:n]) + scores[begins[:n] + step]
    path, now = np.zeros(len(scores), np.int64), value.argmax(1)
    for step in range(lengths.max(initial=1) - 1, -1, -1):
        n = active[step]
        path[begins[:n] + step] = now[:n]
        now[:n] = back[begins[:n] + step, now[:n]]
    return path


def label_words(scores: np.ndarray, begins: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """As ``viterbi``, but texts where no stretch gains half a switch get their one best language directly.

    With k switches there are k + 1 stretches, so one of them has to gain k / (k + 1) of the penalty, half of it at least.
    """
    whole = np.add.reduceat(scores, begins, axis=0, dtype=float).argmax(1)
    path = np.repeat(whole, lengths)
    gain = scores.astype(float) - scores[np.arange(len(scores)), path][:, None]
    total = np.cumsum(gain, axis=0)
    # The most that a language gains over the text's own in any stretch: the running sum less its lowest value before. Every
    # text is set far below the one before it, so that no minimum reaches back across texts.
    apart = (2 * np.abs(gain).sum(0).max(initial=0) + 1) * np.repeat(np.arange(len(begins)), lengths)[:, None]
    low = np.minimum.accumulate(np.vstack([np.zeros((1, scores.shape[1])), total[:-1]]) - apart, axis=0)
    mixed = np.maximum.reduceat((total - apart - low).max(1), begins) > penalty / 2
    if mixed.any():
        chosen = np.repeat(mixed, lengths)
        own = lengths[mixed]
        path[chosen] = viterbi(scores[chosen], np.cumsum(own) - own, own, penalty)
    return path


def identify(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text", penalty: float = SWITCH_PENALTY) -> DataFrame:
    """(id, lang, score, spans) of every row, over its whole text.

    ``lang`` is the language of most letters and ``score`` their share; ``spans`` lists (lang, first word, words). A text that is NULL
    or has no letter is ``und`` with the score 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in tx.slices(batch.column(1)):
                n, k = last - first, max(1, len(model.languages))
                votes, spans = np.zeros((n, k)), [[] for _ in range(n)]
                starts, _, rows = tx.find_words(data, offsets)
                if len(starts) and model.languages:
                    scores, letters = word_scores(model, data, starts)
                    begins = tx.starts_of_runs(rows)
                    path = label_words(scores, begins, np.diff(begins, append=len(rows)), penalty)
                    votes = np.bincount(rows * k + path, letters, minlength=n * k).reshape(n, k)
                    runs = tx.starts_of_runs(rows * k + path)
                    origin = begins[np.searchsorted(begins, runs, "right") - 1]
                    for row, language, at, words in zip(rows[runs], path[runs], runs - origin, np.diff(runs, append=len(rows)), strict=True):
                        spans[row].append({"lang": model.languages[language], "start": int(at), "words": int(words)})
                total, top = votes.sum(1), votes.argmax(1)
                lettered = total > 0
                for i in np.flatnonzero(lettered & (np.bincount(np.searchsorted(offsets, np.flatnonzero(SCRIPT_OF[data] == 1), "right") - 1, minlength=n) == 0)):
                    lettered[i] = any(map(str.isalpha, data[offsets[i]:offsets[i + 1]].tobytes().decode(errors="ignore")))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[first:last], pa.array([model.languages[t] if ok else "und" for t, ok in zip(top, lettered, strict=True)], pa.string()),
                    pa.array(np.where(lettered, votes.max(1) / np.maximum(total, 1), 0.0)),
                    pa.array([s if ok else [] for s, ok in zip(spans, lettered, strict=True)], pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int64()), ("words", pa.int64())])))],
                    [id_column, "lang", "score", "spans"])

    rows = docs.select(F.col(id_column), F.col(text_column).cast("string"))
    kind = rows.schema[0].dataType.simpleString()
    return tx.small_batches(rows).mapInArrow(run, f"`{id_column}` {kind}, lang string, score double, spans array<struct<lang:string,start:bigint,words:bigint>>")
