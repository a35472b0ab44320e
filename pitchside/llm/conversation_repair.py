"""Mend damaged chat conversations with the cheapest edits.

Training needs an optional system turn followed by user and assistant turns in
pairs.  Four edits turn any conversation into one: delete a turn (D), insert
an empty one (I), keep one (K) or give one another role (R).  Iterative-
deepening A* finds them: a depth-first search tries the edits in alphabetical
order and gives up beyond a cost bound, which then rises to the least cost that
was out of reach.  What a state was found to need at least is remembered, so no
state fails twice at the same price.  The first path that ends well is the
cheapest, and of several the first in the alphabet.

A long conversation is searched in blocks of turns.  For each block and each
state at its start, the search finds the best way to every state at its end,
and the best chain of these is the best way through the whole conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.words import release_memory

RETYPE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
# Turns searched at once.
BLOCK = 150
# Bytes of repaired text after which a task hands its rows on.
BATCH_BYTES = 1 << 20

WHITE = " \t\n\v\f\r"
NEVER = 1 << 60
# What it costs at most to go on from one state as if it were another one: two inserted turns.
DETOUR = 2 * INSERT

# What has been said so far: nothing, a system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
_AFTER = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
_NEEDED_ROLE = {START: "user", SYSTEM: "user", ASSISTANT: "user", USER: "assistant"}
_COMPLETE = (START, ASSISTANT)

REPAIRED = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
            "messages array<struct<role: string, text: string>>")
_MESSAGES = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


@lru_cache(1 << 16)
def search(turns: str, state: int, ends: tuple[int, ...], last: bool, most: int = NEVER - 1) -> tuple[int, str] | None:
    """Cost and edits of the cheapest way from ``state`` through some turns to one of the ``ends``, if it costs no more than ``most``.

    A turn is written as the first letter of its role, in upper case if its
    text is truncated, or as ``-`` if it has to go.  Only the ``last`` block may
    end with inserted turns; elsewhere they belong to the next one.
    """
    floor = [0]
    for turn in reversed(turns):
        least = DELETE if turn == "-" else TRUNCATED * turn.isupper() + RETYPE * (turn.lower() not in "sua")
        floor.append(floor[-1] + min(least, DELETE))
    floor.reverse()
    needed: dict[tuple[int, int, int], int] = {}
    path: list[str] = []

    def moves(row: int, state: int, inserted: int):
        turn = turns[row] if row < len(turns) else None
        role = _NEEDED_ROLE[state][0]
        if turn:
            yield "D", DELETE, (row + 1, state, 0)
        # Two inserted turns reach every state that more of them would.
        if inserted < 2 and (turn or last):
            yield "I", INSERT, (row, _AFTER[state, role], inserted + 1)
        if turn and turn != "-":
            extra = TRUNCATED * turn.isupper()
            if (state, turn.lower()) in _AFTER:
                yield "K", extra, (row + 1, _AFTER[state, turn.lower()], 0)
            yield "R", RETYPE + extra, (row + 1, _AFTER[state, role], 0)

    def descend(at: tuple[int, int, int], budget: int) -> bool:
        if needed.get(at, floor[at[0]]) > budget:
            return False
        if at[0] == len(turns) and at[1] in ends:
            return True
        least = NEVER
        for edit, cost, then in moves(*at):
            path.append(edit)
            if descend(then, budget - cost):
                return True
            path.pop()
            least = min(least, cost + needed.get(then, floor[then[0]]))
        needed[at] = least
        return False

    begin, bound = (0, state, 0), floor[0]
    while bound <= most:
        if descend(begin, bound):
            return bound, "".join(path)
        bound = needed[begin]
    return None


def _steps(block: str, state: int) -> Iterator[tuple[int, int, str]]:
    """(end, cost, edits): the ways through a block that can be part of the cheapest repair."""
    least, _ = search(block, state, tuple(range(4)), False)
    for end in range(4):
        if step := search(block, state, (end,), False, least + DETOUR):
            yield end, *step


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and edits of the cheapest repair of a whole conversation, written as ``search`` takes it."""
    ways = {START: (0, "")}
    while len(turns) > BLOCK:
        block, turns = turns[:BLOCK], turns[BLOCK:]
        found = [(end, cost + more, edits + then) for state, (cost, edits) in ways.items() for end, more, then in _steps(block, state)]
        ways = {end: min((cost, edits) for e, cost, edits in found if e == end) for end in {e for e, *_ in found}}
    return min((cost + step[0], edits + step[1]) for state, (cost, edits) in ways.items() if (step := search(turns, state, _COMPLETE, True)))


def apply_edits(edits: str, roles: list[str | None], texts: list[str | None]) -> list[dict]:
    """The messages that the edits leave."""
    state, row, messages = START, 0, []
    for edit in edits:
        if edit != "D":
            role = roles[row] if edit == "K" else _NEEDED_ROLE[state]
            messages.append({"role": role, "text": "" if edit == "I" else texts[row]})
            state = _AFTER[state, role[0]]
        row += edit != "I"
    return messages


def _mend(conv_id: int | None, turns: list, roles: list, texts: list) -> dict:
    seen, marks, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for role, text in zip(roles, texts):
        body, mark = (text or "").rstrip(WHITE), (role or "?")[0]
        # Only the exact initials of known roles can be kept.
        mark = mark if mark in "sua" else "x"
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
            mark = mark.upper() if fault == "truncated" else "-"
        marks.append(mark)
    known = [t for t in turns if t is not None]
    initials = [(role or "")[:1] for role in roles]
    cost, audit = cheapest_edits("".join(marks))
    return {"conv_id": conv_id, "gaps": max(known) - min(known) + 1 - len(set(known)) if known else 0, **faults,
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "cost": cost, "audit": audit, "messages": apply_edits(audit, roles, texts)}


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mend conversations whose turns follow each other in order, also over the end of a batch."""
    schema = pa.schema([*((c, pa.int64()) for c in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                        ("audit", pa.string()), ("messages", _MESSAGES)])
    held, current, done, size = ([], [], []), None, [], 0
    for batch in batches:
        for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns)):
            if held[0] and conv_id != current:
                done.append(_mend(current, *held))
                held = ([], [], [])
                if size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(done, schema)
                    done, size = [], 0
            current = conv_id
            for column, value in zip(held, turn):
                column.append(value)
            size += len(turn[-1] or "") + 100
    if held[0]:
        done.append(_mend(current, *held))
    yield pa.RecordBatch.from_pylist(done, schema)
    release_memory()


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns`` (conv_id, turn, role, text) with its faults, edits and mended messages.

    Turns are taken in order of ``turn``, nulls first, and equal ones by role
    and text.  ``gaps`` counts the missing turn numbers, ``illegal`` the
    neighbours whose roles may not follow each other.  Each turn counts for its
    first fault: blank (nothing but white space, or null), duplicate (role and
    text were there before) or truncated (no full stop, exclamation or question
    mark at the end).  Blank and duplicate turns are deleted; a truncated one
    that stays adds 1 to the cost.  A null or unknown role can't stay as it is.
    ``audit`` has a letter for each edit, and ``messages`` is the result, which
    is empty if nothing is worth keeping.  Rows without conv_id form one
    conversation, an empty table gives none, and other columns are ignored.

    A conversation is one training example and one row, so its turns meet in one task,
    which holds one conversation at a time.
    """
    ordered = (turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.mapInArrow(_repair, REPAIRED)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, edits and a digest of the mended text for every conv_id of ``conversations``, also if no turn of it is left."""
    mended = repair_conversations(turns).withColumn("repaired", F.expr("array_join(transform(messages, m -> concat(m.role, ':', m.text)), '\n')"))
    every, mended = conversations.select(F.col("conv_id").cast("long")).distinct().alias("c"), mended.alias("m")
    counts = [F.coalesce(F.col(f"m.{c}"), F.lit(0).cast("long")).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return (every.join(mended, F.col("c.conv_id").eqNullSafe(F.col("m.conv_id")), "left")
            .select("c.conv_id", *counts, F.coalesce("m.audit", F.lit("")).alias("audit"),
                    F.sha2(F.coalesce("m.repaired", F.lit("")), 256).alias("repaired_sha256")))
