"""Packing tokenised documents into training sequences of balanced cost.

A sequence costs what its attention and its other layers cost: linear in its tokens plus quadratic in the
length of each document in it. Documents are placed longest first, each into the cheapest sequence that has
room for it. What fits nowhere is cut, so every sequence ends up full. The tokens left over after the last full
sequence go into sequences whose lengths are powers of two, so that nothing is padded.

Each task tokenises and packs its own partition in groups of about a million tokens: no shuffle, and
memory bounded by a group or by the longest document.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.llm import text as tx

MAX_CACHED_WORDS = 500_000
ALNUM = np.zeros(256, bool)
ALNUM[list(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")] = True
FOLDED = tx.byte_codes(fold_case=True)


class WordTokenizer:
    """Token ids of whole texts for a lower-casing BPE tokenizer that drops white space, from a bounded cache of words.

    Such a tokenizer splits at white space first, so a text's ids are those of its words, one after the other. A full stop or
    comma after a letter or digit is a piece of its own, so the word is looked up without it.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers
        self.tokenizer = Tokenizer.from_file(path)
        self.bare = Tokenizer.from_file(path)  # for words of letters only, which are one piece once cleaned up
        self.bare.normalizer = None
        self.bare.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.marks = {ord(mark): self.tokenizer.encode(mark, add_special_tokens=False).ids[0] for mark in ".,"}
        self.known: dict[int, int] = {}
        self.forget()

    def forget(self) -> None:
        """Drop the words that at most one run of rows has asked for since the last time; empty at first."""
        if not self.known:
            self.starts, self.lengths, self.uses = (np.zeros(0, np.int64) for _ in range(3))
            self.ids, self.used = np.zeros(1 << 16, np.uint32), 0
            return
        keep = self.uses > 1
        place = np.cumsum(keep) - 1
        self.known = {key: place[at] for key, at in self.known.items() if keep[at]}
        starts, self.lengths = self.starts[keep], self.lengths[keep]
        after = np.cumsum(self.lengths)
        self.starts, self.used = after - self.lengths, int(after[-1]) if len(after) else 0
        ids = self.ids[np.repeat(starts - self.starts, self.lengths) + np.arange(self.used)]
        self.ids = np.concatenate([ids, np.zeros(1 << 16, np.uint32)])
        self.uses = np.zeros(len(starts), np.int64)

    def _learn(self, hashes: list[int], words: list[bytes]) -> None:
        """Add words to the cache."""
        texts = [w.decode() for w in words]
        plain = [i for i, w in enumerate(texts) if w.isalpha()]
        other = [i for i, w in enumerate(texts) if not w.isalpha()]
        ids, lengths, done = [], [], []
        for at in range(0, len(plain), 2000):
            part = plain[at:at + 2000]
            clean = self._clean(" ".join([texts[i] for i in part]))
            if clean.count(" ") == len(part) - 1 and clean.replace(" ", "").isalpha():
                ids.append(np.array(self.bare.encode_batch_fast([clean], add_special_tokens=False)[0].ids, np.uint32))
                lengths.append(np.diff(np.flatnonzero(self.last[ids[-1]]), prepend=-1))
                done += part
            else:  # the clean-up gave a letter marks of its own
                other += part
        for e in self.tokenizer.encode_batch_fast([texts[i] for i in other], add_special_tokens=False):
            ids.append(np.array(e.ids, np.uint32))
            lengths.append(np.array([len(ids[-1])]))
        new, lengths = np.concatenate(ids), np.concatenate(lengths)
        if self.used + len(new) > len(self.ids):
            self.ids = np.concatenate([self.ids[:self.used], np.zeros(self.used + len(new), np.uint32)])
        self.ids[self.used:self.used + len(new)] = new
        self.known.update(zip([hashes[i] for i in done + other], range(len(self.starts), len(self.starts) + len(words)), strict=True))
        self.starts = np.concatenate([self.starts, self.used + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.uses = np.append(self.uses, np.zeros(len(words), np.int64))
        self.used += len(new)

    def _clean(self, text: str) -> str:
        return text.lower() if text.isascii() else self.tokenizer.normalizer.normalize_str(text)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """The ids of each row of a run of rows (see ``text.slices``)."""
        starts, ends, rows = tx.find_words(data, offsets)
        if not len(starts):
            return [np.zeros(0, np.uint32)] * (len(offsets) - 1)
        mark = data[ends - 1]
        marked = ((mark == ord(".")) | (mark == ord(","))) & (ends - starts > 1) & ALNUM[data[ends - 2]]
        ends = ends - marked
        hashes, first, word = np.unique(tx.hash_words(data, starts, ends, FOLDED), return_index=True, return_inverse=True)
        if len(self.known) + len(hashes) > MAX_CACHED_WORDS:
            self.forget()
        keys = hashes.tolist()
        unseen = [i for i, key in enumerate(keys) if key not in self.known]
        if unseen:
            self._learn([keys[i] for i in unseen], [data[starts[first[i]]:ends[first[i]]].tobytes() for i in unseen])
        entry = np.fromiter(map(self.known.__getitem__, keys), np.int64, len(keys))
        self.uses[entry] += 1
        entry = entry[word]
        lengths = self.lengths[entry]
        after = np.cumsum(lengths + marked)
        source = np.repeat(self.starts[entry] - (after - lengths - marked), lengths + marked) + np.arange(after[-1])
        out = self.ids[np.minimum(source, self.used - 1)]
        out[after[marked] - 1] = np.where(mark[marked] == ord("."), self.marks[ord(".")], self.marks[ord(",")])
        bounds = np.concatenate([[0], after])[np.searchsorted(rows, np.arange(len(offsets)))]
        return [out[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def lengths_without_padding(tokens: int, capacity: int) -> list[int]:
    """Full sequences, then powers of two that add up to the rest."""
    rest = tokens % capacity
    return [capacity] * (tokens // capacity) + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]


def pack(lengths: list[int], capacity: int = 4096, attention_weight: float = 1 / 6144) -> list[tuple[int, int, int, int, int]]:
    """Pack documents of these token counts: (document, start, length, sequence, offset) of each piece.

    ``attention_weight`` is the cost of a token pair against that of a token. A document is cut if it is longer
    than ``capacity`` or no sequence has room for it.
    """
    room = lengths_without_padding(sum(lengths), capacity)
    size = room.copy()
    queue = [(0.0, i) for i in range(len(room))]
    pieces = []

    def place(document: int, start: int, length: int) -> int:
        passed, chosen = [], None
        while queue:
            entry = heapq.heappop(queue)
            if room[entry[1]] >= length:
                chosen = entry
                break
            passed.append(entry)
        if chosen is None:
            chosen = max(passed, key=lambda e: room[e[1]])
            passed.remove(chosen)
        for entry in passed:
            heapq.heappush(queue, entry)
        cost, to = chosen
        taken = min(length, room[to])
        pieces.append((document, start, taken, to, size[to] - room[to]))
        room[to] -= taken
        if room[to]:
            heapq.heappush(queue, (cost + taken + attention_weight * taken * taken, to))
        return taken

    todo = [(-min(capacity, n - at), i, at) for i, n in enumerate(lengths) for at in range(0, n, capacity)]
    for negative, document, at in sorted(todo):
        left = -negative
        while left:
            taken = place(document, at, left)
            at, left = at + taken, left - taken
    return pieces


_tokenizers: dict[str, WordTokenizer] = {}


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 2, capacity: int = 4096, id_column: str = "doc_id",
                   text_column: str = "text", group_tokens: int = 1 << 20) -> DataFrame:
    """Tokenise every document (NULL counts as empty), add ``end_id`` and pack all into sequences.

    Returns a row per piece: the document's id, start (its ids before the piece), length, ids (little-endian unsigned 32-bit),
    doc_tokens, sequence_id and offset in the sequence. Rows with the same id are packed as documents of their own.
    """
    end = np.array([end_id], np.uint32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_path not in _tokenizers:  # workers are reused between tasks
            _tokenizers[tokenizer_path] = WordTokenizer(tokenizer_path)
        tokenizer = _tokenizers[tokenizer_path]
        next_sequence = TaskContext.get().partitionId() << 33
        names, ids, held = [], [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal next_sequence
            pieces = pack([len(x) for x in ids], capacity)
            for at in range(0, len(pieces), 2000):
                part = pieces[at:at + 2000]
                document, start, length, sequence, offset = (np.array(x, np.int64) for x in zip(*part, strict=True))
                yield pa.RecordBatch.from_arrays([
                    pa.concat_arrays(names).take(pa.array(document)), pa.array(start), pa.array(length),
                    pa.array([ids[d][s:s + n].tobytes() for d, s, n, _, _ in part], pa.binary()),
                    pa.array([len(ids[d]) for d in document]), pa.array(sequence + next_sequence), pa.array(offset)],
                    [id_column, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            next_sequence += 1 + max(p[3] for p in pieces)

        for batch in batches:
            for first, last, data, offsets in tx.slices(batch.column(1)):
                names.append(batch.column(0)[first:last])
                encoded = tokenizer.encode(data, offsets)
                ids += [np.append(x, end).astype("<u4") for x in encoded]
                held += sum(map(len, encoded)) + len(encoded)
                if held >= group_tokens:
                    yield from packed()
                    names, ids, held = [], [], 0
        if ids:
            yield from packed()

    rows = docs.select(F.col(id_column), F.col(text_column).cast("string"))
    kind = rows.schema[0].dataType.simpleString()
    return tx.small_batches(rows).mapInArrow(run, f"`{id_column}` {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")
