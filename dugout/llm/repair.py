"""Repair of conversation structure with the fewest edits.

A sound conversation is an optional system turn and then user and assistant turns
in strict alternation, or nothing. The cheapest edits to reach one are found by
dynamic programming over the turns. Going backward, the costs to finish from each
state are stored only at every sqrt(n)-th turn; going forward, one block of them is
computed again at a time, and of all edits that keep the cost lowest the first in
the alphabet is taken.

The search sees one byte per turn. Texts join its edits in one sorted pass, so no
task ever holds the texts of a conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AT_ONCE = 1000
"""Conversations whose results are passed on together."""
SPACE = " \t\n\x0b\x0c\r"
FAULTS = ("blank", "duplicate", "truncated")

# A turn as one byte: the place of its role's initial in "sua", or 3, and two flags.
MUST_GO, CUT_OFF = 4, 8
# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
# NEXT is the state after the one turn that an edit can put there, and ROLE that turn's initial.
NEXT = (2, 2, 3, 2)
ROLE = "uuau"
AT_END = (0, 4, 2, 0)
EDIT_COST = {"D": 3, "I": 2, "K": 0, "R": 2}

Costs = tuple[int, int, int, int]


def _moves(turn: int, state: int) -> list[tuple[str, int, int]]:
    """(edit, its cost, state after it) for what can be done with a turn, in the order of the alphabet."""
    moves = [("D", EDIT_COST["D"], state)]
    if not turn & MUST_GO:
        role, more = turn & 3, int(turn & CUT_OFF > 0)
        if role + 1 == NEXT[state] or (role == 0 and state == 0):
            moves.append(("K", more, role + 1))
        moves.append(("R", EDIT_COST["R"] + more, NEXT[state]))
    return moves


def _before(turn: int, after: Costs) -> Costs:
    """The costs to finish from each state before a turn, from those after it."""
    direct = [min(cost + after[to] for _, cost, to in _moves(turn, state)) for state in range(4)]
    insert = EDIT_COST["I"]
    return tuple(min(direct[s], insert + direct[NEXT[s]], 2 * insert + direct[NEXT[NEXT[s]]]) for s in range(4))


def _walk(turns: bytes) -> list[tuple[str, str]]:
    """Per turn, the edits up to and including its own, and the role initials they put in place ('-' where none)."""
    n, block = len(turns), isqrt(len(turns)) + 1
    stored, costs = {n: AT_END}, AT_END
    for at in range(n - 1, -1, -1):
        costs = _before(turns[at], costs)
        if at % block == 0:
            stored[at] = costs
    out, state = [], 0
    for start in range(0, n, block):
        end = min(start + block, n)
        ahead = [stored[end]]
        for at in range(end - 1, start - 1, -1):
            ahead.append(_before(turns[at], ahead[-1]))
        for at in range(start, end):
            after, here = ahead[end - at - 1], ahead[end - at]
            edits = roles = ""
            while not edits or edits[-1] == "I":
                options = [*_moves(turns[at], state), ("I", None, NEXT[state])]
                for edit, cost, to in sorted(options, key=lambda o: o[0]):
                    if here[state] == (EDIT_COST["I"] + here[to] if edit == "I" else cost + after[to]):
                        edits += edit
                        roles += ROLE[state] if edit in "IR" else "-"
                        state = to
                        break
            out.append((edits, roles))
    edits, roles = out.pop() if out else ("", "")
    while AT_END[state]:
        edits, roles, state = edits + "I", roles + ROLE[state], NEXT[state]
    return [*out, (edits, roles)] if n else []


_walk_short = lru_cache(maxsize=1 << 14)(_walk)


def cheapest_edits(turns: bytes) -> list[tuple[str, str]]:
    """The edits for a conversation whose turns are given as bytes; short ones are looked up if seen before."""
    return _walk_short(turns) if len(turns) <= 32 else _walk(turns)


def _groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each key, from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_pylist()
        begins = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)]
        for a, b in zip(begins, begins[1:]):
            if held and held[-1].column(key)[-1].as_py() != keys[a]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of every turn, from turns without their texts."""
    done: list[pa.Table] = []
    for rows in _groups(batches, "conv_id"):
        n = len(rows)
        role, content = rows.column("role_place").to_numpy(), rows.column("content").to_numpy()
        blank, cut = (rows.column(c).to_numpy() for c in ("blank", "cut_off"))
        first = np.zeros(n, bool)
        first[np.unique(content, return_index=True)[1]] = True
        fault = np.where(blank, 0, np.where(~first, 1, np.where(cut, 2, 3)))
        edits = cheapest_edits((role + MUST_GO * (fault < 2) + CUT_OFF * (fault == 2)).astype(np.uint8).tobytes())
        # Sound neighbours are system-user, user-assistant and assistant-user.
        step = role[:-1] * 4 + role[1:]
        illegal = np.concatenate(([False], ~np.isin(step, [1, 6, 9])))
        planned = {"place": np.arange(n), "edits": [e for e, _ in edits], "roles": [r for _, r in edits], "fault": fault.astype(np.int32), "illegal": illegal}
        done.append(pa.table({c: rows.column(c) for c in ("conv_id", "turn", "content")} | planned))
        if len(done) == AT_ONCE:
            yield from pa.concat_tables(done).combine_chunks().to_batches()
            done = []
    if done:
        yield from pa.concat_tables(done).combine_chunks().to_batches()


PLAN = "conv_id long, turn long, content long, place long, edits string, roles string, fault int, illegal boolean"
REPAIRED = "conv_id long, step long, edit string, cost int, fault string, illegal boolean, turn long, role string, text string"
_FIELDS = ("conv_id", "step", "edit", "cost", "fault", "illegal", "turn", "role", "text")


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Carry out planned edits on rows in which the plans of equal turns come just before these turns."""
    full = {"u": "user", "a": "assistant"}
    conversation, step, waiting = object(), 0, []
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if row["edits"] is not None:
                waiting.append(row)
                continue
            if row["conv_id"] != conversation:
                conversation, step = row["conv_id"], 0
            # Turns that are equal in every column share their plans, which the first of them carries out.
            for plan in waiting:
                for edit, role in zip(plan["edits"], plan["roles"]):
                    new = edit == "I"
                    cut_off = not new and edit != "D" and plan["fault"] == 2
                    fault = None if new or plan["fault"] == 3 else FAULTS[plan["fault"]]
                    out.append((
                        conversation, step, edit, EDIT_COST[edit] + cut_off, fault, not new and plan["illegal"],
                        None if new else row["turn"], full.get(role, row["role"]), "" if new else row["text"],
                    ))
                    step += 1
            waiting = []
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in out], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.string(), pa.bool_(), pa.int64(), pa.string(), pa.string()))],
            list(_FIELDS),
        )


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every edit of the cheapest repair of each conversation, in order.

    turns: conv_id, turn, role, text; other columns are ignored. Turns are taken by
    turn number, null first; turns of one number in an order that depends only on
    their role and text. A null role or text counts as empty.

    Returns conv_id, step, edit, cost, fault, illegal, turn, role, text. The edit is
    K (keep, free), R (give the turn the role user or assistant, 2), D (delete, 3) or
    I (insert an empty turn, 2). Blank turns and repeats of an earlier turn must be
    deleted; a turn that stays without an end mark costs 1 more. Of equally cheap
    repairs, the one whose edits come first in the alphabet is taken. `illegal`
    marks a turn whose role cannot follow the one before it. The repaired
    conversation is what is left without the rows of edit D.
    """
    rows = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("content", F.xxhash64("role", "text"))
    end = F.rtrim("text", F.lit(SPACE))
    codes = rows.select(
        "conv_id", "turn", "content", F.expr("case left(role, 1) when 's' then 0 when 'u' then 1 when 'a' then 2 else 3 end").alias("role_place"),
        (end == "").alias("blank"), (~F.right(end, F.lit(1)).isin(".", "!", "?")).alias("cut_off"),
    )
    order = ["conv_id", "turn", "content"]
    plans = codes.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(_plan, PLAN)
    both = plans.withColumns({"role": F.lit(None).cast("string"), "text": F.lit(None).cast("string")}).unionByName(
        rows.withColumns({"place": F.lit(None).cast("long"), "edits": F.lit(None).cast("string"), "roles": F.lit(None).cast("string"), "fault": F.lit(None).cast("int"), "illegal": F.lit(None).cast("boolean")})
    )
    return both.repartition("conv_id").sortWithinPartitions(*order, F.asc_nulls_last("place")).mapInArrow(_apply, REPAIRED)


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conversation, some, done = None, False, []
    fields = ("conv_id", "gaps", *FAULTS, "illegal", "cost", "audit", "repaired_sha256")

    def close() -> None:
        gaps = int(last - lowest + 1 - distinct) if distinct else 0
        done.append((conversation, gaps, *counts, illegal, cost, "".join(audit), digest.hexdigest()))

    for batch in batches:
        for row in batch.to_pylist():
            if not some or row["conv_id"] != conversation:
                if some:
                    close()
                conversation, some = row["conv_id"], True
                counts, illegal, cost, audit, digest, kept = [0, 0, 0], 0, 0, [], hashlib.sha256(), False
                lowest = last = None
                distinct = 0
            audit.append(row["edit"])
            cost += row["cost"]
            illegal += row["illegal"]
            if row["fault"]:
                counts[FAULTS.index(row["fault"])] += 1
            if row["turn"] is not None and row["turn"] != last:
                lowest, last, distinct = row["turn"] if lowest is None else lowest, row["turn"], distinct + 1
            if row["edit"] != "D":
                digest.update(f"{chr(10) if kept else ''}{row['role']}:{row['text']}".encode())
                kept = True
        if len(done) >= AT_ONCE:
            yield pa.RecordBatch.from_pylist([dict(zip(fields, r)) for r in done])
            done = []
    if some:
        close()
        yield pa.RecordBatch.from_pylist([dict(zip(fields, r)) for r in done])


def summarise_repairs(repaired: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost and letters of its edits, and a digest of what is left.

    `gaps` counts the turn numbers missing between the lowest and the highest. The
    digest is the SHA-256 of the lines `role:text` of the repaired conversation.
    """
    return repaired.repartition("conv_id").sortWithinPartitions("conv_id", "step").mapInArrow(
        _summarise,
        "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string",
    )
