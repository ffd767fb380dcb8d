"""Prefix trie and repair of conversations against plain versions (made-up chat turns)."""

import hashlib
import heapq
import random

import pytest

from wxverify.llm.dialogue_repair import EMPTY_SPAN, Parser, joined, repair_conversations, turn_cell
from wxverify.llm.prefix_trie import prefix_trie, subtree_sums

TURNS = "conv_id long, turn long, role string, text string"
NO_TEXT = hashlib.sha256(b"").hexdigest()


def plain_trie(turns, ids):
    """The same figures from lists of whole beginnings."""
    convs = {c: [] for c in ids}
    for c, t, role, text in sorted(turns, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "")):
        convs.setdefault(c, []).append((role or "", text or ""))
    members = {}
    for c in sorted(convs):
        for d in range(len(convs[c]) + 1):
            members.setdefault(tuple(convs[c][:d]), []).append(c)
    rows = {}
    for node, inside in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = ",".join(str(c) for c in inside if len(convs[c]) == len(node))
        rows[inside[0], len(node)] = (
            members[node[:-1]][0] if node else None, len(inside), sum(len(n) == len(node) + 1 for n in below),
            sum(not any(m[:-1] == n for m in below if m) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n), hashlib.sha256(ends.encode()).hexdigest())
    return rows


def random_turns(seed, convs, longest):
    r = random.Random(seed)
    turns = []
    for c in range(convs):
        for t in range(r.randrange(longest)):
            turns.append((c, t, r.choice(["user", "assistant"]) if t else "user", r.choice(["hi", "né", ""]) if t < 6 else "more"))
    return turns


@pytest.mark.parametrize("most", [50_000, 40, 5])
def test_trie_equals_plain_beginnings(spark, most):
    """With few nodes to a task, the tree is cut by joins first."""
    turns = random_turns(3, 60, 12) + [(900, t, "user", "long") for t in range(70)] + [(901, t, "user", "long") for t in range(65)]
    odd = [(-7, None, None, None), (-7, None, "user", "hi"), (-7, 2, "user", "hi"), (-7, 2, "user", "hi")]
    ids = sorted({t[0] for t in turns} | {5000, 5001})
    df = spark.createDataFrame(turns + odd, TURNS).selectExpr("*", "'x' as node", "1 as depth")
    got = {r[:2]: r[2:] for r in map(tuple, prefix_trie(df, spark.createDataFrame([(i,) for i in ids], "conv_id long"), most).collect())}
    assert got == plain_trie(turns + odd, ids)


def test_trie_of_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_trie_of_conversations_without_turns(spark):
    empty = prefix_trie(spark.createDataFrame([], TURNS), spark.createDataFrame([(10,), (9,)], "conv_id long")).collect()
    assert [tuple(r) for r in empty] == [(9, 0, None, 2, 0, 1, 0, hashlib.sha256(b"9,10").hexdigest())]


@pytest.mark.parametrize("size", [1, 2, 3, 50, 400])
def test_subtree_sums_equal_sums_from_the_leaves(size):
    r = random.Random(size)
    for reach in (1, 3, size):
        above = [-1] + [r.randrange(max(0, i - reach), i) for i in range(1, size)]
        own = [r.randrange(100) for _ in above]
        want, got = list(own), [list(own)]
        for i in range(size - 1, 0, -1):
            want[above[i]] += want[i]
        subtree_sums(above, got)
        assert got == [want]


def cheapest(turns):
    """Least (cost, audit) by a search over turns and what may follow, without spans."""
    after = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
    heap, seen = [(0, "", 0, 0)], set()
    while True:
        cost, audit, i, state = heapq.heappop(heap)
        if i == len(turns) and state in (0, 3):
            return cost, audit
        if (i, state) in seen:
            continue
        seen.add((i, state))
        for role, then in after[state].items():
            if role != "s":
                heapq.heappush(heap, (cost + 2, audit + "I", i, then))
        if i < len(turns):
            initial, must_go, cut = turns[i]
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, state))
            for role, then in after[state].items():
                if not must_go and role == initial:
                    heapq.heappush(heap, (cost + cut, audit + "K", i + 1, then))
                elif not must_go and role != "s":
                    heapq.heappush(heap, (cost + 2 + cut, audit + "R", i + 1, then))


def test_parsed_repairs_are_the_cheapest():
    r = random.Random(11)
    for _ in range(1500):
        turns = [(r.choice("suat"), r.random() < 0.2, r.random() < 0.3) for _ in range(r.randrange(14))]
        parser = Parser()
        for turn in turns:
            parser.add(turn_cell(*turn))
        assert parser.best() == cheapest(turns), turns


def test_every_split_of_a_span_gives_the_same_cell():
    r = random.Random(5)
    cells = [turn_cell(r.choice("sua"), r.random() < 0.2, r.random() < 0.3) for _ in range(9)]

    def span(low, high):
        if high - low == 1:
            return cells[low]
        found = [joined(span(low, k), span(k, high)) for k in range(low + 1, high)] if high - low < 6 else [
            joined(span(low, k), span(k, high)) for k in (low + 1, high - 1)]
        assert all(f == found[0] for f in found)
        return found[0]

    assert joined(span(0, 9), EMPTY_SPAN)


def test_repair_of_made_up_conversations(spark):
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
        (2, 0, "user", "Hi."), (2, 1, "user", "Hi."), (2, 4, "assistant", "Well"),  # repeated, then cut short
        (3, 0, "assistant", "Yes."),  # lacks its question
        (4, 0, "user", " \n"), (4, None, None, None),  # nothing to keep
        (5, 7, "user", "A?"), (5, 8, "user", "B?"),
    ]
    df = spark.createDataFrame(turns, TURNS).selectExpr("*", "'x' as audit", "0 as place")
    found = repair_conversations(df)
    report = {r["conv_id"]: tuple(r)[1:] for r in found.report.collect()}
    assert report == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 0, 1, 1, 1, 4, "KDK"), 3: (0, 0, 0, 0, 0, 2, "IK"),
                      4: (0, 2, 0, 0, 1, 6, "DD"), 5: (0, 0, 0, 0, 1, 2, "KR")}
    lines = {}
    for r in found.turns.collect():
        assert r["place"] == len(lines.setdefault(r["conv_id"], []))
        lines[r["conv_id"]].append((r["role"], r["text"]))
    assert lines == {1: [("system", "Be kind."), ("user", "Hi."), ("assistant", "Hello!")], 2: [("user", "Hi."), ("assistant", "Well")],
                     3: [("user", ""), ("assistant", "Yes.")], 5: [("user", "A?"), ("assistant", "B?")]}


def test_repair_of_an_empty_table(spark):
    found = repair_conversations(spark.createDataFrame([], TURNS))
    assert found.report.count() == 0 and found.turns.count() == 0


def test_repair_of_a_very_long_conversation(spark):
    roles = ["user", "assistant"] * 3000
    df = spark.createDataFrame([(1, t, role, f"{t}.") for t, role in enumerate(roles) if t != 2001], TURNS)
    assert repair_conversations(df).report.first()["audit"] == "K" * 2001 + "I" + "K" * 3998
