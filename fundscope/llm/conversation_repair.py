"""Repair the structure of conversations at the least cost.

A sound conversation is an optional system turn, then user and assistant in turn. Faulty
turns are deleted, given another role, or missing ones inserted. A depth-first search with
lower bounds for the rest of a conversation finds the cheapest edits and proves them so.
Conversations of any length are cut into pieces, which are searched one by one for each way
to enter and to leave them; the cheapest ways that fit together make up the whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.session import cut_lineage

# The search takes time with the square of a piece.
PIECE_TURNS = 32
SPACE = " \t\n\v\f\r"
REROLE = INSERT = TRUNCATED = 3
DELETE = 4
# What may follow: at the start, after a system, a user and an assistant turn.
START, AFTER = 0, {"s": 1, "u": 2, "a": 3}
FOLLOWS = ("su", "u", "a", "u")
ROLES = {"u": "user", "a": "assistant"}
COMPLETE = (START, AFTER["a"])
LEGAL_PAIRS = ("su", "ua", "au")
_COUNTS = ("blank", "duplicate", "truncated", "illegal")
_SUMS = (*_COUNTS, "cost")
_PIECE = ("begins boolean, ends boolean, turns array<struct<role:string,text:string>>, first_turn bigint,"
          " last_turn bigint, distinct_turns bigint, blank bigint, duplicate bigint, truncated bigint,"
          " illegal bigint, ways array<struct<enter:int,leave:int,cost:bigint,audit:string>>")

_WAY = pa.struct([("enter", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())])

Turn = tuple[str, str | None]


def fault(text: str, seen: bool) -> str | None:
    """The first fault of a turn: blank, duplicate (``seen``), truncated, or none."""
    end = text.rstrip(SPACE)[-1:]
    if not end:
        return "blank"
    return "duplicate" if seen else None if end in ".!?" else "truncated"


def cheapest_edits(turns: list[Turn], enter: int = START,
                   leave: tuple[int, ...] = COMPLETE) -> tuple[int, str] | None:
    """Cost and initials of the cheapest edits (Delete, Insert, Keep, Rerole) of (role, fault) turns.

    The edits lead from state ``enter`` to one of ``leave``. Of equally cheap ones the first
    in alphabetical order wins. Kept truncated turns cost extra.
    """
    least = [0] * (len(turns) + 1)
    for i in range(len(turns) - 1, -1, -1):
        role, wrong = turns[i]
        least[i] = least[i + 1] + (DELETE if wrong in ("blank", "duplicate") else
                                   TRUNCATED if wrong or role not in AFTER else 0)
    found: tuple[int, str] | None = None
    best: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(0, enter, 0, "")]
    while stack:
        i, state, cost, audit = stack.pop()
        if found and (cost + least[i], audit) > (found[0], found[1][:len(audit)]):
            continue
        if (i, state) in best and best[i, state] <= (cost, audit):
            continue
        best[i, state] = (cost, audit)
        if i == len(turns) and state in leave:
            found = min(found or (cost, audit), (cost, audit))
        # The last one pushed is tried first: keep a turn if that is possible.
        stack += [(i, AFTER[r], cost + INSERT, audit + "I") for r in FOLLOWS[state] if r in ROLES]
        if i < len(turns):
            role, wrong = turns[i]
            stack.append((i + 1, state, cost + DELETE, audit + "D"))
            if wrong not in ("blank", "duplicate"):
                cost += TRUNCATED if wrong else 0
                stack += [(i + 1, AFTER[r], cost + REROLE, audit + "R") for r in FOLLOWS[state] if r in ROLES]
                if role and role in FOLLOWS[state]:
                    stack.append((i + 1, AFTER[role], cost, audit + "K"))
    return found


def apply_edits(turns: list[dict], enter: int, audit: str) -> list[dict]:
    """The turns (role, text) that the edits leave, with the edit that made each."""
    out, state, rest = [], enter, iter(turns)
    for edit in audit:
        turn = {"role": None, "text": ""} if edit == "I" else next(rest)
        if edit == "D":
            continue
        if edit != "K":
            turn = {**turn, "role": ROLES[FOLLOWS[state][-1]]}
        state = AFTER[turn["role"][0]]
        out.append({**turn, "edit": edit})
    return out


def _piece(rows: list[dict], begins: bool, ends: bool) -> dict:
    """One row for consecutive turns of a conversation, with the cheapest edits for each way through."""
    faults = [fault(row["text"], row["seen"]) for row in rows]
    roles = [row["role"][:1] for row in rows]
    ways = []
    for enter in (START,) if begins else range(len(FOLLOWS)):
        for leave in (COMPLETE,) if ends else [(state,) for state in range(len(FOLLOWS))]:
            if way := cheapest_edits(list(zip(roles, faults, strict=True)), enter, leave):
                ways.append({"enter": enter, "leave": leave[-1], "cost": way[0], "audit": way[1]})
    turns = [row["turn"] for row in rows]
    return {"conv_id": rows[0]["conv_id"], "begins": begins, "ends": ends,
            "turns": [{"role": row["role"], "text": row["text"]} for row in rows],
            "first_turn": next((t for t in turns if t is not None), None), "last_turn": turns[-1],
            "distinct_turns": len(set(turns) - {None}), **{k: faults.count(k) for k in _COUNTS[:3]},
            "illegal": sum(a + b not in LEGAL_PAIRS for a, b in pairwise(roles)), "ways": ways}


def _pieces(batches: Iterator[pa.RecordBatch], schema: pa.Schema, size: int) -> Iterator[pa.RecordBatch]:
    """Cut sorted turns into pieces. What touches an end of the partition may go on beyond it."""
    rows: list[dict] = []
    begins, last = False, None
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            row["seen"] |= bool(last) and all(row[k] == last[k] for k in ("conv_id", "turn", "role", "text"))
            new = bool(last) and row["conv_id"] != last["conv_id"]
            if rows and (new or len(rows) == size):
                out.append(_piece(rows, begins, new))
                rows, begins = [], new
            rows.append(row)
            last = row
        yield pa.RecordBatch.from_pylist(out, schema)
    if rows:
        yield pa.RecordBatch.from_pylist([_piece(rows, begins, False)], schema)


def _route(pieces: pa.Table) -> pa.Table:
    """For the pieces of one conversation: how to enter each, and its edits."""
    pieces = pieces.select(["piece", "ways"]).sort_by("piece").to_pylist()
    reached, steps = {START: (0, "")}, []
    for piece in pieces:
        ways: dict[int, tuple] = {}
        for way in piece["ways"]:
            if way["enter"] in reached:
                cost, audit = reached[way["enter"]]
                new = (cost + way["cost"], audit + way["audit"], way)
                if way["leave"] not in ways or new[:2] < ways[way["leave"]][:2]:
                    ways[way["leave"]] = new
        reached = {leave: new[:2] for leave, new in ways.items()}
        steps.append({leave: new[2] for leave, new in ways.items()})
    state = min((state for state in COMPLETE if state in reached), key=reached.get)
    chosen = []
    for step in reversed(steps):
        chosen.append(step[state])
        state = step[state]["enter"]
    chosen.reverse()
    return pa.table({"piece": [p["piece"] for p in pieces],
                     "way": pa.array([{k: way[k] for k in ("enter", "cost", "audit")} for way in chosen], _WAY)})


def repaired_pieces(turns: DataFrame, *, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                    text: str = "text", piece_turns: int = PIECE_TURNS) -> DataFrame:
    """Pieces of conversations in order, each with its turns and the cheapest edits (enter, cost, audit).

    Turns are ordered by number, null first, then by role and text. A role counts by its first
    letter; null roles and texts count as empty, and an empty role is never right.
    """
    rows = turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).cast("bigint").alias("turn"),
                        *[F.coalesce(F.col(c), F.lit("")).alias(to) for c, to in ((role, "role"), (text, "text"))])
    rows = rows.withColumn("same", F.xxhash64("conv_id", "role", "text"))
    # Only texts that occur again in their conversation need their first turn.
    repeats = rows.groupBy("same").agg(F.min(F.struct(F.col("turn").isNotNull().alias("known"), "turn")).alias("first"),
                                       F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(repeats, "same", "left").select(
        "conv_id", "turn", "role", "text", (F.col("first").isNotNull() & ~F.col("turn").eqNullSafe(
            F.col("first.turn"))).alias("seen"))
    rows = rows.repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(32))).sortWithinPartitions(
        "conv_id", "turn", "role", "text")
    id_type = rows.schema["conv_id"].dataType.simpleString()
    empty = rows.sparkSession.createDataFrame([], f"conv_id {id_type}, {_PIECE}").toArrow().schema
    pieces = rows.mapInArrow(lambda batches: _pieces(batches, empty, piece_turns), f"conv_id {id_type}, {_PIECE}")
    pieces = cut_lineage(pieces.withColumn("piece", F.monotonically_increasing_id()))
    # A piece with both ends is a whole conversation, and its only way is the answer.
    routes = pieces.where("not (begins and ends)").select("conv_id", "piece", "ways").groupBy("conv_id").applyInArrow(
        _route, "piece bigint, way struct<enter:int,cost:bigint,audit:string>")
    own = F.col("ways")[0]
    return pieces.join(routes, "piece", "left").select(
        "conv_id", "piece", "turns", "first_turn", "last_turn", "distinct_turns", *_COUNTS,
        *[F.coalesce(F.col("way")[k], own[k]).alias(k) for k in ("enter", "cost", "audit")])


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out: dict[str, list] = {k: [] for k in ("conv_id", "piece", "place", "role", "text", "edit")}
        for row in batch.to_pylist():
            for place, turn in enumerate(apply_edits(row["turns"], row["enter"], row["audit"])):
                for k, value in {"conv_id": row["conv_id"], "piece": row["piece"], "place": place, **turn}.items():
                    out[k].append(value)
        yield pa.record_batch([pa.array(out["conv_id"], batch.schema.field("conv_id").type),
                               pa.array(out["piece"], pa.int64()), pa.array(out["place"], pa.int32()),
                               *[pa.array(out[k], pa.string()) for k in ("role", "text", "edit")]], list(out))


def repair_conversations(turns: DataFrame, **options) -> DataFrame:
    """The repaired turns: conv_id, role, text, the edit that made each, and piece and place to sort by.

    A conversation of which nothing is worth keeping has no rows. See ``repaired_pieces``.
    """
    pieces = repaired_pieces(turns, **options).select("conv_id", "piece", "turns", "enter", "audit")
    id_type = pieces.schema["conv_id"].dataType.simpleString()
    return pieces.mapInArrow(_edited, f"conv_id {id_type}, piece bigint, place int, role string, text string,"
                                      " edit string")


def _summed(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its sorted pieces; texts only pass through the digest."""
    total: dict = {}

    def finished() -> list[dict]:
        if not total:
            return []
        low, high = total["low"], total["high"]
        return [{**total, "gaps": 0 if low is None else high - low + 1 - total["distinct_turns"],
                 "audit": "".join(total["audit"]), "repaired_sha256": total["digest"].hexdigest()}]

    for batch in batches:
        out = []
        for piece in batch.to_pylist():
            if not total or piece["conv_id"] != total["conv_id"]:
                out += finished()
                total = {"conv_id": piece["conv_id"], "low": None, "high": None, "role": None, "audit": [],
                         "digest": hashlib.sha256(), "between": "", **dict.fromkeys([*_SUMS, "distinct_turns"], 0)}
            roles = [turn["role"][:1] for turn in piece["turns"]]
            for k in _SUMS:
                total[k] += piece[k]
            total["illegal"] += total["role"] is not None and total["role"] + roles[0] not in LEGAL_PAIRS
            total["distinct_turns"] += piece["distinct_turns"] - (None is not piece["first_turn"] == total["high"])
            total["low"] = piece["first_turn"] if total["low"] is None else total["low"]
            total["high"], total["role"] = piece["last_turn"], roles[-1]
            total["audit"].append(piece["audit"])
            for turn in apply_edits(piece["turns"], piece["enter"], piece["audit"]):
                total["digest"].update(f"{total['between']}{turn['role']}:{turn['text']}".encode())
                total["between"] = "\n"
        yield pa.RecordBatch.from_pylist([{k: row[k] for k in schema.names} for row in out], schema)
    yield pa.RecordBatch.from_pylist([{k: row[k] for k in schema.names} for row in finished()], schema)


def conversation_audits(turns: DataFrame, **options) -> DataFrame:
    """Per conversation with turns: its faults, the cheapest edits and a digest of what they leave.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles do not fit,
    ``audit`` has one letter per edit, and the digest covers lines of role and text.
    """
    pieces = repaired_pieces(turns, **options)
    out = (f"conv_id {pieces.schema['conv_id'].dataType.simpleString()}, gaps bigint, "
           f"{', '.join(f'{k} bigint' for k in _SUMS)}, audit string, repaired_sha256 string")
    schema = turns.sparkSession.createDataFrame([], out).toArrow().schema
    return pieces.repartition("conv_id").sortWithinPartitions("conv_id", "piece").mapInArrow(
        lambda batches: _summed(batches, schema), out)
