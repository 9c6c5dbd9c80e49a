"""Repairing the structure of chat conversations at the lowest cost, with an audit of every edit.

A well-formed conversation is a possible system turn followed by pairs of a user and an assistant turn. Turns that break this
order can be kept (K), given another role (R), deleted (D), or complemented by an inserted empty turn (I). Of all cheapest
repairs, the one whose audit, the letters of its edits in order, comes first alphabetically is chosen.

The plan is found from the last turn backwards: for each place and each state of the order, the cheapest way to the end. Ways
share their common rest as linked nodes, so a place costs a few nodes however long the conversation is. Where two ways cost the
same, the longest common beginning of their audits is found by jumps of halving length: each node knows the node 2, 4, 8...
edits on and a rolling hash of the edits up to there. Hashes are checked when they are made, so equal ones mean equal edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
FIX, DELETE = 3, 4
#: The role that comes next in each state of the order: at the start, after the system, a user and an assistant turn.
NEXT = ["u", "u", "a", "u"]
AFTER = {"u": 2, "a": 3}
ROLES = {"u": "user", "a": "assistant"}
PRIME, BASE = (1 << 61) - 1, 1_000_003


class Audits:
    """Strings of edits as linked nodes; node 0 is the empty string."""

    def __init__(self):
        self.letters, self.lengths = [""], [0]
        self.jumps: list[list[int]] = [[]]  # the node 2**k edits on
        self.hashes: list[list[int]] = [[]]  # of the first 2**k edits
        self.nodes: dict[tuple[str, int], int] = {}
        self.halves: dict[tuple[int, int], tuple[int, int]] = {}

    def add(self, letter: str, rest: int) -> int:
        """The node of ``letter`` followed by the string of node ``rest``."""
        if (letter, rest) in self.nodes:
            return self.nodes[letter, rest]
        jumps, hashes, k = [rest], [ord(letter)], 0
        while len(self.jumps[jumps[k]]) > k:  # the node there is at least 2**k edits long
            middle = jumps[k]
            jumps.append(self.jumps[middle][k])
            hashes.append(self._hash(k, hashes[k], self.hashes[middle][k]))
            k += 1
        self.letters.append(letter)
        self.lengths.append(self.lengths[rest] + 1)
        self.jumps.append(jumps)
        self.hashes.append(hashes)
        self.nodes[letter, rest] = node = len(self.letters) - 1
        return node

    def _hash(self, k: int, first: int, second: int) -> int:
        """A hash of two stretches of 2**k edits; the next free one if other stretches have it already."""
        value = (first * pow(BASE, 1 << k, PRIME) + second) % PRIME
        while self.halves.setdefault((k, value), (first, second)) != (first, second):
            value = (value + 1) % PRIME
        return value

    def before(self, a: int, b: int) -> bool:
        """Whether the string of node ``a`` comes before that of node ``b``."""
        for k in reversed(range(min(len(self.jumps[a]), len(self.jumps[b])))):
            if k < min(len(self.jumps[a]), len(self.jumps[b])) and self.hashes[a][k] == self.hashes[b][k]:
                a, b = self.jumps[a][k], self.jumps[b][k]
        return self.letters[a] < self.letters[b]

    def text(self, node: int) -> str:
        out = []
        while node:
            out.append(self.letters[node])
            node = self.jumps[node][0]
        return "".join(out)


@lru_cache(maxsize=50_000)
def plan(turns: str) -> tuple[int, str]:
    """(cost, audit) of the best repair. ``turns`` has two characters per turn: the initial of its role, and x if it must go, t if it is truncated, or a dot."""
    audits = Audits()

    def better(a: tuple[int, int], b: tuple[int, int]) -> tuple[int, int]:
        return b if b[0] < a[0] or b[0] == a[0] and b[1] != a[1] and audits.before(b[1], a[1]) else a

    def with_inserts(ways: list[tuple[int, int]]) -> list[tuple[int, int]]:
        for _ in range(2):  # more than two turns in a row are never missing
            for state, role in enumerate(NEXT):
                cost, rest = ways[AFTER[role]]
                if cost + FIX <= ways[state][0]:
                    ways[state] = better(ways[state], (cost + FIX, audits.add("I", rest)))
        return ways

    never = (1 << 60, 0)
    ways = with_inserts([(0, 0), never, never, (0, 0)])
    for at in range(len(turns) - 2, -1, -2):
        role, fault = turns[at], turns[at + 1]
        here = []
        for state, wanted in enumerate(NEXT):
            way = (ways[state][0] + DELETE, audits.add("D", ways[state][1]))
            if fault != "x":
                keeps = role == wanted or state == 0 and role == "s"
                to = 1 if keeps and role == "s" else AFTER[wanted]
                cost = ways[to][0] + (FIX if fault == "t" else 0) + (0 if keeps else FIX)
                if cost <= way[0]:
                    way = better(way, (cost, audits.add("K" if keeps else "R", ways[to][1])))
                if keeps and role == "s":
                    cost = ways[2][0] + (FIX if fault == "t" else 0) + FIX
                    if cost <= way[0]:
                        way = better(way, (cost, audits.add("R", ways[2][1])))
            here.append(way)
        ways = with_inserts(here)
    return ways[0][0], audits.text(ways[0][1])


def apply(audit: str, turns: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """The (role, text) of the repaired turns."""
    out, state, rest = [], 0, iter(turns)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        if edit != "K":
            role = ROLES[NEXT[state]]
        out.append((role, text))
        state = AFTER.get(role[:1], 1)
    return out


def examine(turns: list[tuple[str, str]]) -> tuple[dict[str, int], str]:
    """Counts of blank, duplicate, truncated and illegally ordered turns, and the turns as ``plan`` takes them."""
    counts, seen, codes = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0), set(), []
    for role, text in turns:
        end = text.rstrip(SPACE)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
        if fault:
            counts[fault] += 1
        seen.add((role, text))
        codes.append((role[:1] or " ") + {None: ".", "truncated": "t"}.get(fault, "x"))
    counts["illegal"] = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(codes, codes[1:]))
    return counts, "".join(codes)


def repair_conversations(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """A row per conversation: what is wrong with it, the cheapest repair and the repaired turns.

    Returns the id, gaps (missing turn numbers between the lowest and the highest), blank, duplicate and truncated (turns by the
    first fault that applies), illegal (neighbouring turns whose roles may not follow each other), cost, audit and turns (role and text
    of each repaired turn). Blank turns and those that repeat the role and text of an earlier one are always deleted; an unfinished turn that
    stays adds to the cost. Turns without a number come first; turns of equal number are taken by role and text. NULL roles and
    texts count as empty. A row without an id belongs to the conversation NULL. An empty table gives an empty one.

    Conversations are spread over tasks; one conversation, whose repair is one row, has to fit into the memory of a task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "turns"]
        current, current_key, numbers, own, ids, out, repaired = None, None, [], [], [], [], []

        def finish() -> None:
            counts, codes = examine(own)
            cost, audit = plan(codes) if len(codes) <= 2000 else plan.__wrapped__(codes)
            known = {n for n in numbers if n is not None}
            gaps = max(known) - min(known) + 1 - len(known) if known else 0
            ids.append(current)
            out.append((gaps, *counts.values(), cost, audit))
            repaired.append(apply(audit, own))

        def packed() -> pa.RecordBatch:
            columns = [pa.array(values, kind) for values, kind in zip(zip(*out, strict=True), [pa.int64()] * 6 + [pa.string()], strict=True)]
            flat = [pa.array([turn[i] for turns in repaired for turn in turns], pa.string()) for i in (0, 1)]
            ends = pa.array(np.cumsum([0, *map(len, repaired)]).astype(np.int32))
            turns = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(flat, ["role", "text"]))
            result = pa.RecordBatch.from_arrays([pa.concat_arrays(ids), *columns, turns], [id_column, *names])
            for done in (ids, out, repaired):
                done.clear()
            return result

        for batch in batches:
            for i, (key, number, role, text) in enumerate(zip(*(c.to_pylist() for c in batch.columns), strict=True)):
                if current is None or current_key != key:
                    if current is not None:
                        finish()
                        if len(out) == 1000:
                            yield packed()
                    current, current_key, numbers, own = batch.column(0).slice(i, 1), key, [], []
                numbers.append(number)
                own.append((role, text))
        if current is not None:
            finish()
            yield packed()

    rows = turns.select(F.col(id_column), F.col(turn_column).cast("bigint").alias("turn"),
                        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((role_column, "role"), (text_column, "text"))])
    kind = rows.schema[0].dataType.simpleString()
    rows = rows.repartition(rows[0]).sortWithinPartitions(rows[0], F.asc_nulls_first(rows[1]), rows[2], rows[3])
    return rows.mapInArrow(run, f"`{id_column}` {kind}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
                                "audit string, turns array<struct<role: string, text: string>>")
