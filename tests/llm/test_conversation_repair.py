"""Conversation repair against a search through all edits, on made-up turns."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

from pyspark.sql import functions as F

from eventlens.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string"


def _first_best(turns: list[tuple]) -> tuple[int, str]:
    """Cost and edits by trying every edit for every turn, with at most two insertions before each."""
    seen, faults = set(), []
    for _, role, text in turns:
        words = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)
        faults.append("blank" if not re.search(r"[^\x20\x09-\x0D]", text) else "duplicate" if (role, text) in seen else "" if words[-1] in ".!?" else "truncated")
        seen.add((role, text))

    @cache
    def rest(i: int, last: str, inserted: int) -> tuple[int, str]:
        ways = [(0, "")] if i == len(turns) and last in ("", "a") else []
        fits = lambda initial: last + initial in ("s", "u", "su", "ua", "au")
        add = lambda cost, edit, after: ways.append((cost + after[0], edit + after[1]))
        if inserted < 2:
            for initial in "ua":
                if fits(initial):
                    add(3, "I", rest(i, initial, inserted + 1))
        if i < len(turns):
            add(4, "D", rest(i + 1, last, 0))
            if faults[i] in ("", "truncated"):
                more = 3 * (faults[i] == "truncated")
                if fits(turns[i][1][:1]) and turns[i][1]:
                    add(more, "K", rest(i + 1, turns[i][1][0], 0))
                for initial in "ua":
                    if fits(initial):
                        add(3 + more, "R", rest(i + 1, initial, 0))
        return min(ways, default=(10**9, ""))

    return rest(0, "", 0)


def _conversation(r: random.Random, n: int) -> list[tuple]:
    roles, texts = ["user", "assistant", "system", " ", "", "User"], ["Yes.", "No", " ", "Well!", "So?\n", "é.", "", "One.", "Two.", "Six!", "Ten!"]
    return [(i, r.choices(roles, [8, 8, 2, 1, 1, 1])[0], r.choice(texts) if r.random() < 0.6 else f"Number {i}.") for i in range(n)]


def _audit(turns: list[tuple]) -> dict:
    seen = [t[1:] in [u[1:] for u in turns[:i]] for i, t in enumerate(turns)]
    return repair.audit((*t, s) for t, s in zip(turns, seen))


def test_edits_are_the_least_of_the_cheapest(monkeypatch):
    r = random.Random(3)
    for section in (64, 1, 3):
        monkeypatch.setattr(repair, "SECTION_TURNS", section)
        for _ in range(1200):
            turns = _conversation(r, r.randint(0, 9))
            found = _audit(turns)
            assert (found["cost"], found["audit"]) == _first_best(turns), turns
            left = list(repair.apply_edits(found["audit"], [repair.Turn(*t[1:]) for t in turns]))
            assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for _, role, _ in left))
            lines = "\n".join(f"{role}:{text}" for _, role, text in left)
            assert found["repaired_sha256"] == hashlib.sha256(lines.encode()).hexdigest()


def test_long_conversations_keep_their_edits_over_sections():
    turns = [(i, "user", f"Number {i}.") for i in range(1000)]
    found = _audit(turns)
    assert found["cost"] == 1500 and found["audit"] == "KR" * 500 and found["illegal"] == 999


def test_tables_with_odd_rows(spark):
    rows = [
        (1, 0, "user", "Hello."), (1, 3, "assistant", "Good day."), (1, 3, "assistant", "Good day."), (1, None, None, None),
        (None, 1, "user", "Hello."), (2, None, "user", "x"), (2, None, "user", None), (4, 5, "system", "Be kind."),
    ]
    table = spark.createDataFrame(rows, SCHEMA).withColumns({"place": F.lit(1), "seen": F.lit("x"), "audit": F.lit(0)})
    ids = spark.createDataFrame([(1,), (3,), (3,)], "conv_id long")
    found = {r.conv_id: r for r in repair.audit_conversations(table, ids).collect()}
    assert set(found) == {1, 2, 3, 4, None}
    assert found[1].asDict() | {"repaired_sha256": None} == {
        "conv_id": 1, "gaps": 2, "blank": 1, "duplicate": 1, "truncated": 0, "illegal": 2, "cost": 8, "audit": "DKKD", "repaired_sha256": None,
    }
    assert (found[3].cost, found[3].audit, found[3].repaired_sha256) == (0, "", hashlib.sha256(b"").hexdigest())
    assert (found[None].cost, found[None].audit) == (3, "KI") and found[4].audit == "D" and found[2].blank == 1 and found[2].gaps == 0
    turns = repair.repair_conversations(table).orderBy("conv_id", "turn").collect()
    assert [tuple(t) for t in turns if t.conv_id == 1] == [(1, 0, "K", "user", "Hello."), (1, 1, "K", "assistant", "Good day.")]
    assert [t.edit for t in turns if t.conv_id is None] == ["K", "I"]
    assert repair.audit_conversations(table.limit(0)).count() == 0 and repair.repair_conversations(table.limit(0)).count() == 0


def test_repaired_turns_are_those_of_the_checksum(spark, sf001):
    table = spark.read.parquet(f"{sf001}/conversations.parquet").where("conv_id % 3 > 0 or turn <> 1")
    turns: dict[int, list] = {}
    for t in repair.repair_conversations(table).orderBy("conv_id", "turn").collect():
        turns.setdefault(t.conv_id, []).append(f"{t.role}:{t.text}")
    for r in repair.audit_conversations(table).collect():
        assert r.repaired_sha256 == hashlib.sha256("\n".join(turns.get(r.conv_id, [])).encode()).hexdigest()
