"""Conversation repair against a plain recursion. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

import pytest

from lethe.llm import conversation_repair
from lethe.llm.conversation_repair import START, crossings, edits_between, report, repair, summary

FIELDS = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]


def plain_report(rows: list[tuple]) -> tuple:
    """``(turn, role, text)`` of one conversation to its figures."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    faults, seen = [], set()
    for _, role, text in rows:
        letters = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not letters else "duplicate" if (role, text) in seen
                      else "truncated" if letters[-1] not in ".!?" else "")
        seen.add((role, text))

    @cache
    def best(i: int, last: str, inserts: int) -> tuple[int, str, tuple]:
        """Cheapest edits from turn ``i`` on, after an output that ends with ``last``."""
        ways = []
        if i == len(rows) and last in ("", "a"):
            ways.append((0, "", ()))
        follows = {"": "su", "s": "u", "u": "a", "a": "u"}[last]

        def offer(cost: int, edit: str, i: int, role: str | None, text: str, inserts: int = 0) -> None:
            if role is None or role[:1] and role[0] in follows:
                more, rest, out = best(i, role[0] if role else last, inserts)
                ways.append((cost + more, edit + rest, (f"{role}:{text}", *out) if role else out))

        if inserts < 3:
            for role in ("user", "assistant"):
                offer(2, "I", i, role, "", inserts + 1)
        if i < len(rows):
            offer(3, "D", i + 1, None, "")
            if faults[i] not in ("blank", "duplicate"):
                cut = faults[i] == "truncated"
                offer(cut, "K", i + 1, rows[i][1] or " ", rows[i][2])
                for role in ("user", "assistant"):
                    offer(2 + cut, "R", i + 1, role, rows[i][2])
        return min(ways, default=(10 ** 9, "", ()))

    for i in range(len(rows), 0, -1):  # from the end, so that the recursion stays flat
        for last in ("", "s", "u", "a"):
            best(i, last, 0)
    cost, audit, lines = best(0, "", 0)
    turns = {t for t, _, _ in rows if t is not None}
    initials = [r[:1] for _, r, _ in rows]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, faults.count("blank"), faults.count("duplicate"),
            faults.count("truncated"), sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up(conversations: int, longest: int) -> list[tuple]:
    rng, rows = random.Random(5), []
    for conv in range(conversations):
        turn = 0
        for _ in range(rng.randint(1, longest)):
            turn += rng.choice([0, 1, 1, 1, 1, 3])
            role = rng.choice(["user", "assistant"] * 4 + ["system", "tool", "", None])
            rows.append((conv, rng.choice([turn] * 9 + [None]), role, rng.choice(["Yes.", "No!", "", None, " \n", "cut off", "Long é? \t"]) if rng.random() < .4
                         else f"Turn {rng.randrange(99)}."))
    return rows


@pytest.mark.parametrize("block", [4, 1 << 16])
def test_report_matches_plain_recursion(spark, monkeypatch, block):
    monkeypatch.setattr(conversation_repair, "ROWS_PER_BLOCK", block)
    rows = made_up(120, 9) + [(None, 1, "user", "No number."), (None, 2, "assistant", "None.")] + made_up(1, 1)
    df = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, codes string")
    found = report(df)
    assert found.columns == FIELDS
    expected = {c: plain_report([r[1:] for r in rows if r[0] == c]) for c in {r[0] for r in rows}}
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == expected


def test_long_conversation_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "ROWS_PER_BLOCK", 64)
    rows = [(7, t, r, x) for t, (_, _, r, x) in enumerate(made_up(200, 8))][:700]
    (row,) = report(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert tuple(row)[1:] == plain_report([r[1:] for r in rows])


def test_repaired_turns(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 2, "user", "Hello."), (1, 3, "user", "Are you there?"), (2, 0, "user", "")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert [tuple(r) for r in repair(df).orderBy("place").collect()] == [
        (1, 1, "system", "Be kind."), (1, 2, "user", "Hello."), (1, 3, "assistant", "Are you there?")]
    assert report(df.limit(0)).collect() == [] and repair(df.limit(0)).collect() == []


def test_pieces_give_the_same_edits_as_the_whole():
    rng = random.Random(3)
    for _ in range(200):
        codes = bytes(rng.randrange(16) for _ in range(rng.randint(1, 60)))
        end = crossings([summary(codes)])[-1]
        cuts = sorted({0, len(codes), *(rng.randrange(len(codes)) for _ in range(3))})
        parts = [codes[a:b] for a, b in zip(cuts, cuts[1:])]
        states = crossings([summary(p) for p in parts])
        assert states[-1] == end
        assert b"".join(edits_between(p, a, b) for p, a, b in zip(parts, states, states[1:])) == edits_between(codes, START, end)
