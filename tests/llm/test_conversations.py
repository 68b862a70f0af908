"""Conversation repair against a search through all edits. All turns are made up for the test."""

from __future__ import annotations

import random
import re
from functools import lru_cache

from adlens.llm import conversations as C

WELL_FORMED = re.compile(r"(s?(ua)+)?")


def best_edits(rows: list[tuple[str, str, str]]) -> tuple[int, str, list[str]]:
    """The cheapest repair of (role, text, fault) rows, by trying every edit; at most two turns are put in at a place."""
    @lru_cache(None)
    def best(k: int, last: str, begun: bool, inserts: int):
        options = []
        if k == len(rows) and last in ("", "a"):
            options.append((0, "", ()))

        def add(cost, edit, role, text, at, more):
            ok = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
            if role[:1] and role[0] in ok:
                rest = best(at, role[0], True, more)
                if rest:
                    options.append((cost + rest[0], edit + rest[1], (f"{role}:{text}", *rest[2])))

        if inserts < 2:
            for role in ("user", "assistant"):
                add(5, "I", role, "", k, inserts + 1)
        if k < len(rows):
            role, text, fault = rows[k]
            if rest := best(k + 1, last, begun, 0):
                options.append((2 + rest[0], "D" + rest[1], rest[2]))
            if fault in ("", "truncated"):
                extra = 5 if fault else 0
                add(extra, "K", role, text, k + 1, 0)
                for new in ("user", "assistant"):
                    add(extra + 1, "R", new, text, k + 1, 0)
        return min(options) if options else None

    return best(0, "", False, 0)


def with_faults(rows):
    seen, out = set(), []
    for role, text in rows:
        role, text = role or " ", " " if text is None else text
        shown = text.rstrip(C.BLANK)
        fault = "blank" if not shown else "duplicate" if (role, text) in seen else "" if shown[-1] in ".!?" else "truncated"
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def made_up(rng, size):
    roles = ["user", "assistant", "user", "assistant", "system", None, "tool", "u2"]
    return [(rng.choice(roles), rng.choice([f"Say {rng.randrange(9)}.", f"Well {rng.randrange(99)}!", f"cut {rng.randrange(9)}", "", None, "\t ", "so?\n"]))
            for _ in range(size)]


def test_conversations_are_repaired_at_least_cost(spark):
    rng = random.Random(4)
    given = {k: made_up(rng, rng.choice([1, 2, 3, 5, 8, 12, 40])) for k in range(150)}
    given[None] = made_up(rng, 6)
    # Ascending texts in one turn keep the order that a hash would change.
    rows = [(k, None if i == 0 and k in (1, 2) else i, role, text, i) for k, turns in given.items() for i, (role, text) in enumerate(turns)]
    found = C.repaired(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, place int").repartition(5))
    summary = {r.conv_id: r for r in found.summary.collect()}
    turns = {}
    for r in sorted(found.turns.collect(), key=lambda r: r.position):
        turns.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert summary.keys() == given.keys()
    for k, rows in given.items():
        rows = with_faults(rows)
        cost, audit, left = best_edits(rows)
        got = summary[k]
        assert (got.cost, got.audit) == (cost, audit), rows
        assert turns.get(k, []) == list(left)
        assert WELL_FORMED.fullmatch("".join(t[0] for t in left))
        initials = "".join(role[0] for role, _, _ in rows)
        assert got.illegal == sum(initials[i:i + 2] not in ("su", "ua", "au") for i in range(len(initials) - 1))
        assert [got.blank, got.duplicate, got.truncated] == [sum(f == name for *_, f in rows) for name in C.FAULTS]


def test_long_conversations_span_blocks(spark):
    rows = [(7, 2 * k, "user" if k % 2 == 0 else "assistant", f"Turn {k}.") for k in range(3 * C.BLOCK_ROWS + 5)]
    rows += [(7, 2 * k, *rows[k][2:]) for k in (3, 9000)]
    found = C.repaired(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    got = found.summary.collect()[0]
    assert (got.duplicate, got.cost, got.gaps) == (2, 6, len(rows) - 3)
    assert got.audit.count("D") == 3 and len(got.audit) == len(rows)
    assert found.turns.count() == len(rows) - 3


def test_no_rows(spark):
    found = C.repaired(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))
    assert found.summary.count() == found.turns.count() == 0
