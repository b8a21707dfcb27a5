"""Repair of conversations whose turns are missing, doubled, cut short or mislabelled.

A sound conversation has an optional system turn and then pairs of a user and an
assistant turn. Each row can be kept, given another role or deleted, and empty
turns can be inserted. Edits have prices; rows and the state of the conversation
so far span a lattice, and its cheapest path is the repair. The path is searched
from both ends at once until no crossing of equal price can be missing.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.llm.textarrays import small

KEEP, REROLE, DELETE, INSERT, CUT_SHORT = 0, 1, 2, 5, 5
_ROLES = {"s": "system", "u": "user", "a": "assistant"}
# Role initials that may follow each state, and the state after them. States: nothing yet, system, user, assistant.
_NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_SOUND_ENDS = (0, 3)

_VISIBLE = re.compile(r"[^\x20\x09-\x0D]")
_LAST_VISIBLE = re.compile(r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\Z")

_Node = tuple[int, int]


def _steps(rows: str, faults: str, node: _Node) -> Iterator[tuple[str, int, _Node]]:
    """``(edit, price, next node)`` of every edit at a node; no two have the same initial."""
    at, state = node
    for role, then in _NEXT[state].items():
        if role != "s":
            yield "I", INSERT, (at, then)
    if at < len(rows):
        yield "D", DELETE, (at + 1, state)
        if faults[at] not in "bd":
            extra = CUT_SHORT * (faults[at] == "t")
            for role, then in _NEXT[state].items():
                if rows[at] == role:
                    yield "K", KEEP + extra, (at + 1, then)
                elif role != "s":
                    yield "R", REROLE + extra, (at + 1, then)


def _steps_back(rows: str, faults: str, node: _Node) -> Iterator[tuple[str, int, _Node]]:
    """``(edit, price, previous node)`` of every edit that leads to a node."""
    at, state = node
    for before in range(4):
        for place in (at, at - 1) if at else (at,):
            for edit, price, then in _steps(rows, faults, (place, before)):
                if then == node:
                    yield edit, price, (place, before)


class _Side:
    """One direction of the search: cheapest price of each node reached, and the step that led there."""

    def __init__(self, ends: list[_Node], direction: int):
        self.price = dict.fromkeys(ends, 0)
        self.step: dict[_Node, tuple[str, _Node] | None] = dict.fromkeys(ends)
        self.length = dict.fromkeys(ends, 0)
        self.done: set[_Node] = set()
        # Free steps always move along the rows, so at equal price nodes are finished in row order.
        self._direction = direction
        self.heap = [(0, direction * at, state) for at, state in ends]

    def top(self) -> float:
        while self.heap and (self._direction * self.heap[0][1], self.heap[0][2]) in self.done:
            heapq.heappop(self.heap)
        return self.heap[0][0] if self.heap else float("inf")

    def pop(self) -> _Node:
        _, at, state = heapq.heappop(self.heap)
        node = (self._direction * at, state)
        self.done.add(node)
        return node

    def reach(self, node: _Node, price: int, edit: str, source: _Node) -> None:
        known = self.price.get(node)
        if known is None or price < known or (price == known and self._less(node, edit, source)):
            self.step[node], self.length[node] = (edit, source), self.length[source] + 1
            if known is None or price < known:
                self.price[node] = price
                heapq.heappush(self.heap, (price, self._direction * node[0], node[1]))

    def _less(self, node: _Node, edit: str, source: _Node) -> bool:
        """Whether a step of equal price gives the lesser audit than the one known."""
        known, other = self.step[node]
        if self._direction < 0:
            return edit < known  # the first edit after the node; different steps have different initials
        # Audits from the start differ first just after the last node that both paths share.
        while source != other:
            ahead = self.length[source] - self.length[other]
            if ahead >= 0:
                edit, source = self.step[source]
            if ahead <= 0:
                known, other = self.step[other]
        return edit < known

    def audit(self, node: _Node) -> str:
        edits = []
        while (step := self.step[node]) is not None:
            edits.append(step[0])
            node = step[1]
        return "".join(edits if self._direction < 0 else reversed(edits))


@functools.lru_cache(maxsize=1 << 14)
def cheapest_edits(rows: str, faults: str) -> tuple[int, str]:
    """Price and initials of the cheapest edits, the least in ASCII order of several.

    ``rows`` holds the first letter of each row's role, ``faults`` for each row one of
    ``b``\\ lank, ``d``\\ uplicate, ``t``\\ runcated or ``-``. Initials: Keep, Rerole,
    Delete, Insert.
    """
    start, ends = (0, 0), [(len(rows), state) for state in _SOUND_ENDS]
    ahead, back = _Side([start], 1), _Side(ends, -1)
    best = float("inf") if len(rows) else 0
    while ahead.top() + back.top() <= best:
        if len(ahead.heap) <= len(back.heap) and ahead.heap or not back.heap:
            side, other, steps = ahead, back, _steps
        else:
            side, other, steps = back, ahead, _steps_back
        node = side.pop()
        for edit, price, then in steps(rows, faults, node):
            if then not in side.done:
                side.reach(then, side.price[node] + price, edit, node)
                if then in other.price:
                    best = min(best, side.price[then] + other.price[then])
    crossings = {n for n in back.done.union(ends) if n in ahead.price and ahead.price[n] + back.price[n] == best}
    # A crossing behind another one on the same path adds nothing.
    first = [n for n in crossings if ahead.step[n] is None or ahead.step[n][1] not in crossings]
    return int(best), min(ahead.audit(n) + back.audit(n) for n in first)


def row_faults(turns: list[tuple[str, str]]) -> str:
    """First fault of each ``(role, text)``: ``b``\\ lank, ``d``\\ uplicate, ``t``\\ runcated or ``-`` for none."""
    seen, out = set(), []
    for turn in turns:
        # Digests, so that long texts aren't kept twice.
        key = hashlib.blake2b("\0".join(turn).encode(), digest_size=16).digest()
        if not (last := _LAST_VISIBLE.search(turn[1]) if _VISIBLE.search(turn[1]) else None):
            out.append("b")
        elif key in seen:
            out.append("d")
        else:
            out.append("-" if last[1] in ".!?" else "t")
        seen.add(key)
    return "".join(out)


def repair(turns: list[tuple[str, str]]) -> tuple[str, int, str, list[tuple[str, str]]]:
    """``(faults, price, edits, repaired turns)`` of a conversation's ``(role, text)``."""
    faults = row_faults(turns)
    price, edits = cheapest_edits("".join(role[:1] or "-" for role, _ in turns), faults)
    repaired, at, state = [], 0, 0
    for edit in edits:
        if edit == "D":
            at += 1
            continue
        role, text = ("", "") if edit == "I" else turns[at]
        initial = role[:1] if edit == "K" else next(r for r in _NEXT[state] if r != "s")
        repaired.append((role if edit == "K" else _ROLES[initial], text))
        state, at = _NEXT[state][initial], at + (edit != "I")
    return faults, price, edits, repaired


_TURNS = "array<struct<role: string, text: string>>"


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``(conv_id, turn, role, text)``, repaired at the least price.

    Returns ``turns`` (the repaired roles and texts), ``edits`` (initials of Keep,
    Rerole, Delete and Insert), ``cost``, counts of ``blank``, ``duplicate`` and
    ``truncated`` rows, ``illegal`` (neighbours whose roles may not follow each other)
    and ``gaps`` (turn numbers missing between the first and the last). Rows are read
    by turn, nulls first, and equal turns by role and text. A null role or text
    counts as empty, a null ``conv_id`` is one conversation, other columns are
    ignored. A conversation is one row of the result, so its turns meet in one task.
    """
    rows = F.sort_array(F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    given = turns.groupBy("conv_id").agg(rows.alias("rows"), F.coalesce(span, F.lit(0)).cast("bigint").alias("gaps"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches, 64):
            out = {k: [] for k in ("turns", "edits", "cost", "blank", "duplicate", "truncated", "illegal")}
            for conversation in batch.column("rows"):
                texts = [(r["role"], r["text"]) for r in conversation.as_py()]
                faults, cost, edits, repaired = repair(texts)
                pairs = [a[0][:1] + b[0][:1] for a, b in zip(texts[:-1], texts[1:], strict=True)]
                counts = [faults.count(c) for c in "bdt"]
                values = [[{"role": r, "text": t} for r, t in repaired], edits, cost, *counts, sum(p not in ("su", "ua", "au") for p in pairs)]
                for name, value in zip(out, values, strict=True):
                    out[name].append(value)
            kinds = [pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])), pa.string(), *[pa.int64()] * 5]
            columns = [pa.array(v, k) for v, k in zip(out.values(), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("gaps"), *columns], ["conv_id", "gaps", *out])

    kind = turns.schema["conv_id"].dataType.simpleString()
    numbers = "cost bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint"
    return given.mapInArrow(work, f"conv_id {kind}, gaps bigint, turns {_TURNS}, edits string, {numbers}")
