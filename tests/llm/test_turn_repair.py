"""Conversation repair against trying all edits, and odd made-up conversations."""

import re

import numpy as np
import pytest

from tradewind.llm import turn_repair
from tradewind.llm.turn_repair import cheapest_edits, repair, repair_conversations


def brute(rows, faults):
    """Try every edit of every row with at most a few insertions between rows."""
    best = (0, "") if not rows else (2 * len(rows), "D" * len(rows))

    def go(at, roles, price, edits):
        nonlocal best
        if price > best[0] or not re.fullmatch("s?(ua)*u?", roles):
            return
        if at == len(rows):
            if re.fullmatch("(s?(ua)+)?", roles):
                best = min(best, (price, edits))
        else:
            go(at + 1, roles, price + 2, edits + "D")
            if faults[at] not in "bd":
                extra = 5 * (faults[at] == "t")
                go(at + 1, roles + rows[at], price + extra, edits + "K")
                for role in "ua":
                    go(at + 1, roles + role, price + 1 + extra, edits + "R")
        for role in "ua":
            go(at, roles + role, price + 5, edits + "I")

    go(0, "", 0, "")
    return best


@pytest.mark.parametrize("seed", range(8))
def test_edits_equal_brute_force(seed):
    rng = np.random.default_rng(seed)
    for _ in range(150):
        n = rng.integers(0, 9)
        rows = "".join(rng.choice(list("uuaas-"), n))
        faults = "".join(rng.choice(list("-----btd"), n))
        assert cheapest_edits(rows, faults) == brute(rows, faults), (rows, faults)


def test_insertion_and_long_conversations(monkeypatch):
    # With dear deletions, turns are inserted instead.
    monkeypatch.setattr(turn_repair, "DELETE", 20)
    monkeypatch.setattr(turn_repair, "REROLE", 20)
    cheapest_edits.cache_clear()
    assert cheapest_edits("uu", "--") == (10, "KIKI")
    cheapest_edits.cache_clear()
    monkeypatch.undo()
    cost, edits = cheapest_edits("ua" * 20_000 + "uuaa" + "ua" * 20_000, "-" * 80_004)
    assert cost == 2 and len(edits) == 80_004


def test_odd_conversations(spark):
    # Made-up turns: nulls, a repeated row, a cut text, a turn of an unknown role, equal turns.
    rows = [
        (1, None, "system", "Be brief."), (1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, 3, "user", "Hello!"), (1, 4, "user", " \n"),
        (2, None, None, None), (None, 1, "assistant", "Why?"), (None, 0, "user", "Yes.\n"),
        (3, 0, "user", "One."), (3, 1, "assistant", "Two"), (3, 2, "tool", "Three."),
        (4, 0, "user", "x" * 3_000_000 + "."), (4, 1, "assistant", "y."),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as cost")
    got = {r["conv_id"]: r for r in repair_conversations(turns).collect()}
    names = ("edits", "cost", "gaps", "blank", "duplicate", "truncated", "illegal")
    assert [got[1][n] for n in names] == ["KKDRD", 5, 2, 1, 1, 0, 3]
    assert [tuple(t) for t in got[1]["turns"]] == [("system", "Be brief."), ("user", "Hi."), ("assistant", "Hello!")]
    assert [got[2][n] for n in names] == ["D", 2, 0, 1, 0, 0, 0] and got[2]["turns"] == []
    assert [got[None][n] for n in names] == ["KK", 0, 0, 0, 0, 0, 0]
    assert [got[3][n] for n in names] == ["KDR", 3, 0, 0, 0, 1, 1]
    assert got[4]["edits"] == "KK"
    assert repair([]) == ("", 0, "", [])
    assert repair_conversations(turns.limit(0)).count() == 0
