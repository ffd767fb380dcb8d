"""Cheapest repair of conversations whose turns are blank, repeated, cut short or out of order.

A good conversation is empty, or an optional system turn and then pairs of a user and an assistant turn.  Each
turn may be kept, given another role or deleted, and empty turns may be inserted.  The cheapest edits are found by
weighted interval parsing: a cell of a span holds, for every pair of grammar symbols "from state p to state q",
the least (cost, audit) of edits that turn the span into turns leading from p to q.  The rules are ``pq -> pr rq``.
Because they cover all states r, any one split of a span gives its whole cell, so spans are joined pairwise, bottom-up
by length, and a conversation takes a number of cells that grows with its length and not with its cube.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxverify.llm.shared import saved

#: What may follow: from each state, the state that a turn with this role's initial leads to.
#: 0: nothing yet, 1: after the system turn, 2: after a user turn, 3: after an assistant turn.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
GOOD_ENDS = (0, 3)
ROLES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, CUT_SHORT = 2, 3, 2, 1

Cell = dict[tuple[int, int], tuple[int, str]]


def joined(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans together.

    Of equal costs the audit that sorts first stays.  Neither of two audits of one cost and span starts with the
    other, so what stays is also the least behind or before any other audit.
    """
    cell: Cell = {}
    for (p, r), (cost, audit) in left.items():
        for q in range(len(NEXT)):
            if (r, q) in right:
                more, rest = right[r, q]
                found = (cost + more, audit + rest)
                if (p, q) not in cell or found < cell[p, q]:
                    cell[p, q] = found
    return cell


def insertions() -> Cell:
    """Closure of insertions: the cell of the empty span."""
    cell: Cell = {(p, p): (0, "") for p in range(len(NEXT))}
    one = cell | {(p, q): (INSERT, "I") for p, after in enumerate(NEXT) for initial, q in after.items() if initial in ROLES}
    for _ in NEXT:
        cell = joined(cell, one)
    return cell


EMPTY_SPAN = insertions()


@lru_cache(1 << 12)
def turn_cell(initial: str, must_go: bool, cut_short: bool) -> Cell:
    """The cell of one turn, with insertions before it."""
    cell: Cell = {(p, p): (DELETE, "D") for p in range(len(NEXT))}
    if not must_go:
        for p, after in enumerate(NEXT):
            for role, q in after.items():
                if role == initial:
                    cell[p, q] = (CUT_SHORT * cut_short, "K")
                elif role in ROLES:
                    cell[p, q] = (REROLE + CUT_SHORT * cut_short, "R")
    return joined(EMPTY_SPAN, cell)


class Parser:
    """Joins the cells of turns as they come; holds one span of each power of two at most."""

    def __init__(self):
        self.spans: list[tuple[int, Cell]] = []

    def add(self, cell: Cell) -> None:
        size = 1
        while self.spans and self.spans[-1][0] == size:
            cell = joined(self.spans.pop()[1], cell)
            size *= 2
        self.spans.append((size, cell))

    def best(self) -> tuple[int, str]:
        """Cost and audit of the cheapest repair of all turns so far."""
        cell = EMPTY_SPAN
        for _, span in reversed(self.spans):
            cell = joined(span, cell)
        return min(cell[0, q] for q in GOOD_ENDS if (0, q) in cell)


BLANK, REPEATED, TRUNCATED, SOUND = range(4)
FLOW = {"su", "ua", "au"}
REPORT = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
WHITE = " \t\n\x0b\x0c\r"


class Conversation:
    """What is known of a conversation after some of its turns."""

    def __init__(self):
        self.parser, self.faults, self.illegal, self.before = Parser(), [0, 0, 0, 0], 0, None
        self.first = self.last = None
        self.numbers = 0

    def add(self, turn: int | None, initial: str, fault: int) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.numbers += 1
        self.illegal += self.before is not None and self.before + initial not in FLOW
        self.before = initial
        self.faults[fault] += 1
        self.parser.add(turn_cell(initial, fault in (BLANK, REPEATED), fault == TRUNCATED))

    def report(self, conv: int) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.numbers
        return conv, gaps, *self.faults[:SOUND], self.illegal, *self.parser.best()


def _reports(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each conversation, whose turns come together and in order."""
    number = state = None
    for batch in batches:
        done = []
        turns = [None if missing else int(t) for t, missing in zip(batch["turn"], batch["turn"].isna())]
        for conv, turn, initial, fault in zip(batch["conv_id"].tolist(), turns, batch["initial"], batch["fault"].tolist()):
            if conv != number:
                if state is not None:
                    done.append(state.report(number))
                number, state = conv, Conversation()
            state.add(turn, initial, fault)
        if done:
            yield pd.DataFrame(done, columns=REPORT)
    if state is not None:
        yield pd.DataFrame([state.report(number)], columns=REPORT)


def _edited(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The turns that each conversation's audit leaves or adds; the audit comes before the turns."""
    def role_at(place: int) -> str:
        return ROLES["ua"[(place - odd) % 2]]

    def inserted() -> None:
        nonlocal at, place
        while at < len(audit) and audit[at] == "I":
            rows.append((number, place, role_at(place), "", "I"))
            at, place = at + 1, place + 1

    number, audit, at, place, odd = None, "", 0, 0, 0
    for batch in batches:
        rows: list[tuple] = []
        for conv, is_turn, role, text in zip(batch["conv_id"].tolist(), batch["is_turn"], batch["role"], batch["text"]):
            if not is_turn:
                number, audit, at, place = conv, text, 0, 0
                odd = (len(audit) - audit.count("D")) % 2
            else:
                edit, at = audit[at], at + 1
                if edit != "D":
                    rows.append((conv, place, role if edit == "K" else role_at(place), text, edit))
                    place += 1
            inserted()
        yield pd.DataFrame(rows, columns=["conv_id", "place", "role", "text", "edit"])


@dataclass
class Repair:
    """``report``: a row per conversation.  ``turns``: the repaired turns, each conversation's together and in order."""
    report: DataFrame
    turns: DataFrame


def repair_conversations(turns: DataFrame) -> Repair:
    """Finds the faults of every conversation (conv_id, turn, role, text) and its cheapest repair.

    Turns are taken by number, those without one first; equal numbers by role and then by a fingerprint of the text.
    A null role or text counts as ''.  A turn is blank, a repetition of an earlier role and text, or cut short (its
    last sign is none of ``.!?``); the first of these that holds is counted.  Blank and repeated turns are deleted.
    ``gaps`` counts the numbers that are missing between the first and the last, ``illegal`` the neighbours whose
    roles can't follow each other.  ``audit`` has a letter for each edit: K keep, R new role, D delete, I insert.
    Other columns are left out; an empty table gives empty results.

    Turns are parsed without their texts, as a stream, so that a conversation may have any length; the texts are
    shuffled once, to be written in their new order.
    """
    clean = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
    known = clean.withColumn("finger", F.unhex(F.md5(F.concat_ws(":", F.length("role"), "role", "text"))))
    end = F.rtrim("text", F.lit(WHITE))
    fault = F.when(end == "", BLANK).when(~F.right(end, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)
    slim = known.select("conv_id", "turn", "role", "finger", fault.alias("fault"))
    again = F.row_number().over(Window.partitionBy("conv_id", "finger").orderBy(F.col("turn").asc_nulls_first())) > 1
    marked = slim.withColumn("fault", F.when((F.col("fault") != BLANK) & again, REPEATED).otherwise(F.col("fault")))
    order = [F.col("turn").asc_nulls_first(), "role", "finger"]
    kind = ", ".join(f"{c} {'string' if c == 'audit' else 'long'}" for c in REPORT)
    report = saved(turns.sparkSession, marked.repartition("conv_id").sortWithinPartitions("conv_id", *order, F.col("fault").desc())
                   .select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), "fault").mapInPandas(_reports, kind),
                   "conversation-report")
    plans = report.select("conv_id", F.lit(False).alias("is_turn"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                          F.col("audit").alias("text"), F.lit(None).cast("binary").alias("finger"))
    both = plans.unionByName(known.withColumn("is_turn", F.lit(True)))
    edited = (both.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", *order)
              .select("conv_id", "is_turn", "role", "text")
              .mapInPandas(_edited, "conv_id long, place long, role string, text string, edit string"))
    return Repair(report, edited)
