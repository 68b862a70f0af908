"""Repairs the turns of conversations with as few edits as possible.

A well-formed conversation may begin with a system turn; then user and
assistant take turns, user first, assistant last. Blank turns and repeats of
earlier ones must go. The cheapest edits are found by dynamic programming over
the four states that a conversation can be in. Costs are worked out from the
end back but kept only at every square root of the rows; walking forward, one
block at a time is worked out again, so a long conversation takes little memory.

Texts stay where they are meanwhile. A row takes part as one byte that names
its role and its fault, and only kept turns fetch their text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import inf, isqrt
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.batches import stored

#: Costs of the edits, and of leaving a turn in that breaks off.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Rows whose bytes are joined before they meet the rest of their conversation.
BLOCK_ROWS = 4096
#: Conversations of up to this many rows are repaired once for all that look alike.
SHORT = 32

BLANK = " \t\n\x0b\x0c\r"
ROLES = "sua"  # first letters of system, user and assistant; a row's byte counts them from 0, any other is 3
FAULTS = ("blank", "duplicate", "truncated")  # from 1 on, in the byte's next two bits
#: The states: nothing yet, and after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after the one turn that may be put in, or that a turn may be changed to.
NEXT = (USER, USER, ASSISTANT, USER)
#: The state after a turn of each role; None where it may not stand.
KEPT = ((SYSTEM, None, None, None), (USER, USER, None, USER), (None, None, ASSISTANT, None), (None,) * 4)


def _with_inserts(costs: list[float]) -> list[float]:
    """The cheapest end from each state, where turns may be put in first."""
    user, assistant = min(costs[USER], INSERT + costs[ASSISTANT]), min(costs[ASSISTANT], INSERT + costs[USER])
    return [min(costs[START], INSERT + user), min(costs[SYSTEM], INSERT + user), user, assistant]


#: A conversation may end before it begins, or after an assistant turn.
END = _with_inserts([0, inf, inf, 0])


def _before(row: int, after: list[float]) -> list[float]:
    """The cheapest end from each state in front of a row, given those behind it."""
    role, fault = KEPT[row & 3], row >> 2
    costs = [DELETE + cost for cost in after]
    if fault in (0, 3):
        extra = TRUNCATED if fault else 0
        for state in range(4):
            costs[state] = min(costs[state], extra + REROLE + after[NEXT[state]])
            if role[state] is not None:
                costs[state] = min(costs[state], extra + after[role[state]])
    return _with_inserts(costs)


class Repair(NamedTuple):
    """The cheapest edits: their cost, their first letters, and the row (-1 if put in) and new role of each turn left.

    A role of ``k`` is the row's own.
    """

    cost: int
    audit: str
    rows: list[int]
    roles: str


def repair(rows: bytes) -> Repair:
    """Keep (K), Rerole (R), Delete (D) and Insert (I) turns; of equally cheap edits the first in ASCII order."""
    step = isqrt(len(rows)) + 1
    costs, checkpoints = END, {len(rows): END}
    for k in reversed(range(len(rows))):
        costs = _before(rows[k], costs)
        if k % step == 0:
            checkpoints[k] = costs
    total, state = costs[START], START
    audit, left, roles = [], [], []
    for begin in range(0, len(rows) + 1, step):
        end = min(begin + step, len(rows))
        block = [checkpoints[end]]
        for k in reversed(range(begin, end)):
            block.append(_before(rows[k], block[-1]))
        block.reverse()
        k = begin
        while k < end or (end == len(rows) and block[-1][state]):
            here = block[k - begin]
            after = block[k - begin + 1] if k < end else None
            cost = here[state]
            if after and DELETE + after[state] == cost:
                audit.append("D")
                k += 1
                continue
            if INSERT + here[NEXT[state]] == cost:
                edit, row, state = "I", -1, NEXT[state]
            else:
                row, kept = k, KEPT[rows[k] & 3][state]
                extra = TRUNCATED if rows[k] >> 2 else 0
                k += 1
                if kept is not None and extra + after[kept] == cost:
                    edit, state = "K", kept
                else:
                    edit, state = "R", NEXT[state]
            audit.append(edit)
            left.append(row)
            roles.append("k" if edit == "K" else ROLES[state - 1])
    return Repair(int(total), "".join(audit), left, "".join(roles))


def _facts(rows: bytes) -> tuple[list[int], Repair]:
    """How many rows have each fault, how many neighbours clash, and the repair."""
    faults = [sum(r >> 2 == k for r in rows) for k in (1, 2, 3)]
    clashes = sum((a & 3, b & 3) not in ((0, 1), (1, 2), (2, 1)) for a, b in zip(rows, rows[1:]))
    return [*faults, clashes], repair(rows)


_known_facts = lru_cache(1 << 16)(_facts)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Conversations, with their rows' bytes in blocks, to their edits."""
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            rows = b"".join(block["rows"] for block in row["blocks"])
            places = [p for block in row["blocks"] for p in range(block["place"], block["place"] + len(block["rows"]))]
            counts, found = (_known_facts if len(rows) <= SHORT else _facts)(rows)
            out.append({"conv_id": row["conv_id"], **dict(zip((*FAULTS, "illegal"), counts)), "cost": found.cost, "audit": found.audit,
                        "places": [places[k] if k >= 0 else None for k in found.rows], "roles": found.roles})
        yield pa.RecordBatch.from_pylist(out, schema=pa.schema(
            [("conv_id", pa.int64()), *((name, pa.int64()) for name in (*FAULTS, "illegal", "cost")), ("audit", pa.string()),
             ("places", pa.list_(pa.int64())), ("roles", pa.string())]))


class Repaired(NamedTuple):
    """``summary``: ``(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit)`` of each conversation.
    ``turns``: ``(conv_id, position, role, text)`` of each turn left.
    """

    summary: DataFrame
    turns: DataFrame


def repaired(conversations: DataFrame) -> Repaired:
    """Repair every conversation of ``(conv_id, turn, role, text)``.

    Rows follow ``turn`` (NULL first), then role and a hash of the text. A NULL
    role or text reads as one space. Only a row's first fault counts: blank, a
    repeat of an earlier role and text, or broken off, without ``.``, ``!`` or
    ``?`` at its end. ``gaps`` counts the turn numbers missing between the first
    and the last. A role that is none of system, user and assistant by its first
    letter can't stay. Rows without a ``conv_id`` form a conversation.

    The edits of a conversation come as one string, so its rows' bytes meet in
    one task; its texts don't.
    """
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("text", "role"))
    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                                role.alias("role"), text.alias("text"))
    key = F.unhex(F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)).alias("key")
    last = F.right(F.rtrim("text", F.lit(BLANK)), F.lit(1))
    fault = F.when(last == "", 1).when(last.isin(".", "!", "?"), 0).otherwise(3)
    initial = F.pmod(F.instr(F.lit(ROLES), F.left("role", F.lit(1))) - 1, F.lit(4))
    facts = rows.select("conv_id", "turn", "role", key, F.when(F.col("role") == "", 3).otherwise(initial).alias("initial"), fault.alias("fault"))
    order = ["conv_id", "turn", "role", "key"]
    facts = stored(facts.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()),
                   "conversation-rows")

    same = [F.col("conv_id").eqNullSafe(F.col("conv")), F.col("key") == F.col("again")]
    repeats = facts.groupBy(F.col("conv_id").alias("conv"), F.col("key").alias("again")).agg(
        F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    coded = facts.join(repeats, same, "left").selectExpr(
        "conv_id", "turn", "place", "initial + 4 * IF(fault <> 1 AND place > first, 2, fault) AS byte")
    blocks = coded.groupBy("conv_id", F.expr(f"place div {BLOCK_ROWS}").alias("block")).agg(
        F.min("place").alias("place"),
        F.expr("unhex(array_join(transform(array_sort(collect_list(struct(place, byte))), r -> lpad(hex(r.byte), 2, '0')), ''))").alias("rows"))
    whole = blocks.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("place", "rows"))).alias("blocks"))
    edits = stored(whole.mapInArrow(_repaired, "conv_id long, blank long, duplicate long, truncated long, illegal long, cost long, "
                                               "audit string, places array<long>, roles string"), "conversation-edits")

    numbers = facts.groupBy("conv_id", "turn").agg(F.lit(1)).groupBy(F.col("conv_id").alias("conv")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"))
    summary = edits.join(numbers, same[0], "left").select("conv_id", "gaps", *FAULTS, "illegal", "cost", "audit")

    left = edits.select("conv_id", "roles", F.posexplode("places").alias("position", "place")).withColumn(
        "new_role", F.expr("CASE substr(roles, position + 1, 1) WHEN 'u' THEN 'user' WHEN 'a' THEN 'assistant' END"))
    left = left.drop("roles").join(facts.select("place", "key"), "place", "left")
    # Repeats of a row are gone, so its role and text name a turn that is left.
    kept = left.where("place IS NOT NULL").select(F.col("conv_id").alias("conv"), "position", "new_role", F.col("key").alias("again"))
    texts = rows.select("conv_id", "role", "text", key).join(kept, same).groupBy("conv_id", "key", "position", "new_role").agg(
        F.first("role").alias("role"), F.first("text").alias("text"))
    turns = texts.select("conv_id", "position", F.coalesce("new_role", "role").alias("role"), "text").unionByName(
        left.where("place IS NULL").select("conv_id", "position", F.col("new_role").alias("role"), F.lit("").alias("text")))
    return Repaired(summary, turns)
