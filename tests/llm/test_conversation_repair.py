"""Repairs against a search over all edits, and against conversations repaired in one piece.

All conversations here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from itertools import groupby, pairwise

import pytest

from fundscope.llm import conversation_repair

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_repair(turns):
    """Try edits in order of cost and letters until the roles are right: (cost, audit, turns)."""
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, at, roles, out = heapq.heappop(queue)
        if (at, roles[-1:]) in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, [f"{role}:{text}" for role, text in out]
        # Prefixes of equal cost and role are interchangeable, so the first one is the best.
        done.add((at, roles[-1:]))
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 3, audit + "I", at, roles + role[0], (*out, (role, ""))))
        if at < len(turns):
            role, text, wrong = turns[at]
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, roles, out))
            if wrong not in ("blank", "duplicate"):
                cost += 3 if wrong else 0
                if role:
                    heapq.heappush(queue, (cost, audit + "K", at + 1, roles + role[0], (*out, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 3, audit + "R", at + 1, roles + new[0], (*out, (new, text))))
    raise AssertionError


def plain_audit(rows):
    """All figures of one conversation from its (turn, role, text) rows."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1:]))
    seen, turns = set(), []
    for _, role, text in rows:
        body = text.strip(" \t\n\v\f\r")
        wrong = ("blank" if not body else "duplicate" if (role, text) in seen
                 else None if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
        turns.append((role, text, wrong))
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    faults = [wrong for _, _, wrong in turns]
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows))
    cost, audit, out = plain_repair(turns)
    return (gaps, faults.count("blank"), faults.count("duplicate"), faults.count("truncated"), illegal, cost,
            audit, hashlib.sha256("\n".join(out).encode()).hexdigest())


def made_conversations(n, turns, seed):
    rng = random.Random(seed)
    rows = []
    for conv in range(n):
        for turn in range(rng.randrange(1, turns)):
            role = rng.choice(["system", "tool", None, ""]) if rng.random() < 0.15 else ("user", "assistant")[turn % 2]
            text = rng.choice(["Yes.", "No!", "And then", "", " \n", None, f"Answer {turn}.", f"Well {turn}. "])
            rows += [(conv, rng.choice([turn, turn, turn, None]), role, text)] * rng.choice([1, 1, 1, 1, 2, 0])
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize(("n", "turns", "piece"), [(150, 12, 32), (12, 60, 4)])
def test_audits_match_plain_search(spark, n, turns, piece):
    rows = made_conversations(n, turns, piece)
    got = {r[0]: tuple(r)[1:] for r in conversation_repair.conversation_audits(
        spark.createDataFrame(rows, SCHEMA), piece_turns=piece).collect()}
    want = {conv: plain_audit([r[1:] for r in own]) for conv, own in groupby(
        sorted(rows, key=lambda r: r[0]), key=lambda r: r[0])}
    assert got == want


def test_repaired_turns(spark):
    rows = [(1, 0, "user", "Hello?"), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Good day."),
            (1, 3, "user", "Thank you."), (2, 0, "system", "Be kind."), (3, 5, "user", None)]
    got = conversation_repair.repair_conversations(spark.createDataFrame(rows, SCHEMA))
    assert [tuple(r) for r in got.orderBy("piece", "place").select("conv_id", "role", "text", "edit").collect()] == [
        (1, "user", "Hello?", "K"), (1, "assistant", "Good day.", "K"), (1, "user", "Thank you.", "K"),
        (1, "assistant", "", "I")]


def test_no_conversations(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert conversation_repair.conversation_audits(turns).count() == 0
    assert conversation_repair.repair_conversations(turns).count() == 0
