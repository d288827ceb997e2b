"""Repairing the order of roles in conversations at the least cost.

A conversation is whole if it is empty or has an optional system turn and then
user and assistant in turns.  Each turn may be kept, given the other role, or
deleted, and empty turns may be inserted.  These edits are steps through a
lattice of (turns seen, role expected next), searched from both ends at once:
a forward and a reverse heap grow until no cheaper or equally cheap path can
join them, and of all joins the one with the least list of edits is taken.

Turns are read in order and cut into sections.  Beyond a section only the best
way to each expected role is carried, so a conversation of any length takes
little memory.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.texts import record_batch

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
SPACE = "\x20\t\n\x0b\x0c\r"
SECTION_TURNS = 64

#: What the role's first letter leads to: 0 nothing yet, 1 system, 2 user, 3 assistant came last.
_NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_WANTED = ("user", "user", "assistant", "user")
_WHOLE = (0, 3)

AUDIT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class Turn(NamedTuple):
    role: str
    text: str
    fault: str | None = None  # blank, duplicate or truncated


def fault(text: str, seen: bool) -> str | None:
    """The first fault of a turn; ``seen`` says whether the same turn came before."""
    words = text.strip(SPACE)
    return "blank" if not words else "duplicate" if seen else None if words[-1] in ".!?" else "truncated"


def _edits(turns: list[Turn]) -> tuple[dict, dict]:
    """The lattice's steps (cost, edit, node) out of and into each node (turns seen, state)."""
    out: dict[tuple, list] = {(i, s): [] for i in range(len(turns) + 1) for s in range(4)}
    into: dict[tuple, list] = {node: [] for node in out}
    for i, state in out:
        wanted = _NEXT[state, _WANTED[state][0]]
        steps = [(INSERT, "I", (i, wanted))]
        if i < len(turns):
            turn = turns[i]
            steps.append((DELETE, "D", (i + 1, state)))
            if turn.fault in (None, "truncated"):
                more = TRUNCATED * (turn.fault is not None)
                steps.append((REROLE + more, "R", (i + 1, wanted)))
                if (kept := _NEXT.get((state, turn.role[:1]))) is not None:
                    steps.append((more, "K", (i + 1, kept)))
        out[i, state] = steps
        for cost, edit, node in steps:
            into[node].append((cost, edit, (i, state)))
    return out, into


def cheapest(steps: tuple[dict, dict], start: tuple, ends: list[tuple]) -> tuple[int, str] | None:
    """Cost and letters of the cheapest edits from ``start`` to one of ``ends``,
    the least letters if several cost the same; None if no edits lead there.

    Free steps only go on by a turn.  Nodes of equal cost therefore leave each
    heap in the direction of the search, so that the first way to a node is also
    the least.
    """
    heaps = [[(0, start[0], "", start)], [(0, -end[0], "", end) for end in ends]]
    heapq.heapify(heaps[1])
    settled: tuple[dict, dict] = {}, {}
    best: tuple[int, str] | None = None
    while heaps[0] and heaps[1] and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best[0]):
        back = len(settled[1]) < len(settled[0])
        cost, _, edits, node = heapq.heappop(heaps[back])
        if node in settled[back]:
            continue
        settled[back][node] = cost, edits
        for more, edit, other in steps[back][node]:
            way = edit + edits if back else edits + edit
            if other in settled[not back]:
                rest, letters = settled[not back][other]
                join = cost + more + rest, letters + way if back else way + letters
                best = join if best is None else min(best, join)
            if other not in settled[back]:
                heapq.heappush(heaps[back], (cost + more, -other[0] if back else other[0], way, other))
    return best


def apply_edits(edits: str, turns: Iterable[Turn], state: int = 0) -> Iterator[tuple[str, str, str]]:
    """(edit, role, text) of every turn that the edits leave or insert."""
    turns = iter(turns)
    for edit in edits:
        role, text = (_WANTED[state], "") if edit == "I" else next(turns)[:2]
        if edit != "D":
            role = _WANTED[state] if edit == "R" else role
            state = _NEXT[state, role[0]]
            yield edit, role, text


class _Way(NamedTuple):
    """The best way so far to one state."""

    cost: int
    edits: str
    digest: object  # of the turns left, joined by line breaks


def _further(ways: dict[int, _Way], turns: list[Turn], last: bool) -> dict[int, _Way]:
    """The best way to each state after one more section."""
    steps = _edits(turns)
    out = {}
    for goal in [_WHOLE] if last else [(s,) for s in range(4)]:
        found = []
        for state, way in ways.items():
            if more := cheapest(steps, (0, state), [(len(turns), s) for s in goal]):
                found.append((way.cost + more[0], way.edits + more[1], state, more[1]))
        if found:
            cost, edits, state, more = min(found)
            digest = ways[state].digest.copy()
            first = not ways[state].edits.strip("D")
            for _, role, text in apply_edits(more, turns, state):
                digest.update(f"{'' if first else chr(10)}{role}:{text}".encode("utf-8", "replace"))
                first = False
            out[goal[0]] = _Way(cost, edits, digest)
    return out


def audit(turns: Iterable[tuple[int | None, str, str, bool]]) -> dict:
    """Faults, cheapest edits and checksum of one conversation, given as
    (turn, role, text, seen before) in order."""
    counts = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal"), 0)
    ways = {0: _Way(0, "", hashlib.sha256())}
    section: list[Turn] = []
    first = number = before = None
    for turn, role, text, seen in turns:
        if len(section) == SECTION_TURNS:
            ways, section = _further(ways, section, last=False), []
        section.append(Turn(role, text, fault(text, seen)))
        if section[-1].fault:
            counts[section[-1].fault] += 1
        counts["illegal"] += before is not None and before + role[:1] not in ("su", "ua", "au")
        before = role[:1]
        if turn is not None and turn != number:
            # Each new number closes the gap of one that had been expected.
            counts["gaps"] += 0 if first is None else turn - number - 1
            first, number = turn if first is None else first, turn
    if section:
        ways = _further(ways, section, last=True)
    way = ways[0]
    return counts | {"cost": way.cost, "audit": way.edits, "repaired_sha256": way.digest.hexdigest()}


def _in_order(rows: DataFrame) -> DataFrame:
    """Conversations whole within partitions and their turns in order."""
    return rows.sortWithinPartitions("conv_id", F.col("place").asc_nulls_first(), "turn", "role", "text")


def _conversations(batches: Iterable[pa.RecordBatch], columns: list[str]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    """Each conversation's rows, read on as they are used."""
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ["conv_id", *columns])))
    for conv_id, group in groupby(rows, key=lambda row: row[0]):
        yield conv_id, (row[1:] for row in group)


def _turns(rows: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    shown = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" "))
    return rows.select(F.col(conv_id).cast("long").alias("conv_id"), F.col(turn).cast("long").alias("turn"), shown(role).alias("role"), shown(text).alias("text"))


def audit_conversations(rows: DataFrame, ids: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Faults and cheapest repair of each conversation in ``rows``, one row per turn.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and
    ``truncated`` count turns by their first fault; ``illegal`` counts
    neighbours whose roles do not follow each other.  ``audit`` has a letter for
    each edit (Keep, Rerole, Delete, Insert), ``cost`` is their sum, and
    ``repaired_sha256`` is that of the repaired ``role:text`` lines.

    Turns go by number, those without one first, equal numbers by role and
    text.  A null role or text counts as one space; a null conv_id is a
    conversation of its own.  ``ids`` (conv_id) names conversations to report
    even if they have no turns: zeros and no edits.  An empty table gives an
    empty one.  Other columns are ignored.
    """
    rows = _turns(rows, conv_id, turn, role, text).withColumn("place", F.lit(1))
    if ids is not None:
        none = F.lit(None)
        rows = rows.unionByName(ids.select(F.col(conv_id).cast("long").alias("conv_id"), none.cast("long").alias("turn"), none.cast("string").alias("role"), none.cast("string").alias("text"), F.lit(0).alias("place")))
    # The window keeps to this partitioning, so the texts are shuffled once.
    same = Window.partitionBy("conv_id", "place", "role", "text").orderBy("turn")
    rows = rows.repartition("conv_id").withColumn("seen", F.row_number().over(same) > 1)
    out = pa.schema([("conv_id", pa.int64()), *[(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")], ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conversation, turns in _conversations(batches, ["place", "turn", "role", "text", "seen"]):
            found = {"conv_id": conversation} | audit(row[1:] for row in turns if row[0])
            yield record_batch({c: [v] for c, v in found.items()}, out)

    return _in_order(rows).mapInArrow(run, AUDIT)


def repair_conversations(rows: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The turns of the repaired conversations: conv_id, ``turn`` from 0 on,
    ``edit``, role and text.  Rules as in :func:`audit_conversations`;
    conversations of which nothing is left do not appear."""
    edits = audit_conversations(rows, None, conv_id, turn, role, text)
    none = F.lit(None)
    edits = edits.select("conv_id", none.cast("long").alias("turn"), none.cast("string").alias("role"), F.col("audit").alias("text"), F.lit(0).alias("place"))
    # The edits come as a row before the turns of their conversation.
    both = _turns(rows, conv_id, turn, role, text).withColumn("place", F.lit(1)).unionByName(edits)
    out = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conversation, turns in _conversations(batches, ["role", "text"]):
            _, letters = next(turns)
            held: list[tuple] = []
            for number, row in enumerate(apply_edits(letters, (Turn(*t) for t in turns))):
                held.append((conversation, number, *row))
                if len(held) == SECTION_TURNS:
                    yield record_batch(dict(zip(out.names, map(list, zip(*held)))), out)
                    held = []
            if held:
                yield record_batch(dict(zip(out.names, map(list, zip(*held)))), out)

    return _in_order(both.repartition("conv_id")).mapInArrow(run, "conv_id long, turn long, edit string, role string, text string")
