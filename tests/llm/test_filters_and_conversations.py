"""Filter audits and conversation repair against brute force."""

import random
import re
from itertools import permutations, product

from lockstep.llm import conversations, queries
from lockstep.llm.filter_audit import audit_filters, orders_through_edges

SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def run_filters(rows, order):
    """Applies filters one by one to (failed letters, groups) rows; yields what each step leaves and removes."""
    left = rows
    for letter in order:
        gone, left = [r for r in left if letter in r[0]], [r for r in left if letter not in r[0]]
        failing = sum(letter in r[0] for r in rows)
        yield (len(left), len(gone), failing - len(gone), sum(r[0] == {letter} for r in rows), *[sum(r[1][i] for r in gone) for i in range(2)])


def expected_audit(rows, letters):
    """{(order, step): counts} with the Shapley sum last."""
    found = {("".join(order), i + 1): counts for order in permutations(letters) for i, counts in enumerate(run_filters(rows, order))}
    removed = {letter: sum(c[1] for (order, step), c in found.items() if order[step - 1] == letter) for letter in letters}
    return {(order, step): (*c, removed[order[step - 1]]) for (order, step), c in found.items()}


def test_every_edge_is_walked_by_the_orders_that_pass_it():
    walked = orders_through_edges(4)
    for (state, i), ways in walked.items():
        assert ways == sum(sum(1 << x for x in order[:order.index(i)]) == state for order in permutations(range(4)))


def test_audit_matches_filters_run_one_by_one(spark):
    rng = random.Random(1)
    rows = [(rng.choice("xy"), *[rng.choice([True, False, None]) for _ in range(5)], "clash") for _ in range(200)] + [(None, None, None, None, None, None, "clash")]
    table = spark.createDataFrame(rows, "part string, a boolean, b boolean, c boolean, g boolean, h boolean, state string")
    found = audit_filters(table, {"A": "a", "B": "b", "C": "c"}, "part", {"good_lost": "g", "toxic_lost": "h"}).collect()
    for part in ("x", "y", None):
        own = [({k for k, v in zip("ABC", r[1:4]) if v}, (bool(r[4]), bool(r[5]))) for r in rows if r[0] == part]
        assert {(r.filter_order, r.step): tuple(r)[3:] for r in found if r.part == part} == expected_audit(own, "ABC")
    assert audit_filters(table.limit(0), {"A": "a", "B": "b"}, "part", {}).count() == 0


def test_text_filters_of_the_corpus_match_plain_python(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    labels = {r.doc_id: (r.quality == 1, r.toxic == 1) for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    first, parts = {}, {}
    for r in sorted(docs, key=lambda r: r.doc_id):
        text = r.text or ""
        words = SPACE.findall(text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": first.setdefault(text, r.doc_id) < r.doc_id}
        parts.setdefault(r.source or "", []).append(({k for k, v in fails.items() if v}, labels.get(r.doc_id, (False, False))))
    found = {}
    for r in queries.filter_order_audit(spark, folder).collect():
        found.setdefault(r.part, {})[r.filter_order, r.step] = tuple(r)[3:]
    assert found == {part: expected_audit(rows, "ABCDE") for part, rows in parts.items()}


def best_repair(turns):
    """(cost, audit) by trying all strings of edits that insert at most three turns."""
    best = None
    for edits in {"".join(e) for n in range(len(turns) + 4) for e in product("KRDI", repeat=n) if n - e.count("I") == len(turns)}:
        cost, options, rest = 0, [""], iter(turns)
        for e in edits:
            role, fault = ("", ".") if e == "I" else next(rest)
            if fault == "x" and e != "D":
                break
            cost += {"K": 0, "R": 3, "D": 4, "I": 3}[e] + 3 * (fault == "t" and e != "D")
            options = options if e == "D" else [o + r for o in options for r in ("ua" if e in "RI" else role)]
        else:
            if any(re.fullmatch("(s?(ua)+)?", o) for o in options):
                best = min(best or (cost, edits), (cost, edits))
    return best


def test_plan_is_the_cheapest_and_alphabetically_first():
    rng = random.Random(3)
    for _ in range(250):
        turns = [(rng.choice("suuaa x"), rng.choice("....tx")) for _ in range(rng.randint(0, 4))]
        assert conversations.plan("".join(r + f for r, f in turns)) == best_repair(turns), turns


def test_long_audits_are_compared_like_strings():
    rng, audits = random.Random(4), conversations.Audits()
    nodes = []
    for _ in range(60):
        node, text = 0, ""
        for letter in rng.choice(["", "K", "KI"]) + "".join(rng.choices("KD", [30, 1], k=rng.randint(0, 70))):
            node, text = audits.add(letter, node), letter + text
        assert audits.text(node) == text
        nodes.append((text, node))
    assert all(audits.before(a, b) == (x < y) for x, a in nodes for y, b in nodes)


def test_hash_collisions_are_told_apart(monkeypatch):
    monkeypatch.setattr(conversations, "PRIME", 10_007)
    test_long_audits_are_compared_like_strings()


def test_repaired_turns_and_counts(spark):
    # Made-up chat turns.
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (1, 3, "assistant", "Hello"), (1, 5, "assistant", " "),
            (2, None, None, None), (3, 0, "user", "One."), (3, 1, "user", "Two."), (None, 0, "assistant", "Alone!"), (4, 0, "user", "Long. " * 300_000), (4, 1, "assistant", "Yes.")]
    table = spark.createDataFrame([(*r, 7) for r in rows], "conv_id long, turn long, role string, text string, cost int")
    found = {r.conv_id: r for r in conversations.repair_conversations(table).collect()}
    assert tuple(found[1])[1:8] == (2, 1, 1, 1, 2, 11, "KKDKD")
    assert [tuple(t) for t in found[1].turns] == [("system", "Be brief."), ("user", "Hi."), ("assistant", "Hello")]
    assert (found[2].audit, found[2].cost, found[2].turns) == ("D", 4, [])
    assert found[3].audit == "KR" and found[3].turns[1].role == "assistant"
    assert found[None].audit == "IK" and found[4].audit == "KK"
    assert conversations.repair_conversations(table.limit(0)).count() == 0


def test_long_conversation_is_repaired_in_little_time():
    turns = "".join(random.Random(5).choice(["u.", "a.", "a.", "ut", "ax"]) for _ in range(20_000))
    cost, audit = conversations.plan.__wrapped__(turns)
    assert len(audit) - audit.count("I") == 20_000 and cost >= 4 * turns.count("x")
