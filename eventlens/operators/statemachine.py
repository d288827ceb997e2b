"""Per-key state machine with alerts on invalid transitions.

A transition table over a finite state set makes each event a function
from states to states (an invalid event keeps the state).  Functions
compose, so a long run of one key is split into arrival buckets:

1. each bucket composes its events into one state-to-state map;
2. the maps of one key are composed across its buckets (one small row per
   bucket) to give every bucket's starting state;
3. each bucket replays its events from that state and emits the alerts.

This keeps a machine that sends a large share of all events from landing
in one task.  The transition table is data, passed as a parameter.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.binary import EVENT_TYPES
from . import batched

STATES = ["Initial", "W", "X", "Y", "Z"]
# Allowed transitions: state -> {event: next state}; reaching Terminal
# returns the machine to Initial.
TRANSITIONS = {
    "Initial": {"a": "W", "c": "X"},
    "W": {"b": "Y"},
    "X": {"b": "Y", "d": "Z"},
    "Y": {"e": "Z"},
    "Z": {"g": "Terminal"},
}


def transition_tables(transitions: dict[str, dict[str, str]]):
    n, m = len(STATES), len(EVENT_TYPES)
    nxt = np.tile(np.arange(n), (m, 1)).T.copy()
    ok = np.zeros((n, m), dtype=bool)
    for s, moves in transitions.items():
        for e, t in moves.items():
            i, j = STATES.index(s), EVENT_TYPES.index(e)
            nxt[i, j] = 0 if t == "Terminal" else STATES.index(t)
            ok[i, j] = True
    return nxt, ok


_MAP_SCHEMA = T.StructType(
    [T.StructField("k", T.LongType()), T.StructField("b", T.LongType()),
     T.StructField("m", T.ArrayType(T.IntegerType()))]
)
_START_SCHEMA = T.StructType(
    [T.StructField("k", T.LongType()), T.StructField("b", T.LongType()), T.StructField("start", T.IntegerType())]
)
_ALERT_SCHEMA = T.StructType(
    [
        T.StructField("msgOffset", T.LongType()),
        T.StructField("k", T.LongType()),
        T.StructField("state", T.StringType()),
        T.StructField("eventType", T.StringType()),
    ]
)


def state_machine_alerts(
    events: DataFrame,
    key: str = "sourceAddress",
    order: str = "msgOffset",
    transitions: dict[str, dict[str, str]] = TRANSITIONS,
    width: int = 1 << 44,
) -> DataFrame:
    """Alerts ``(order, key, state, eventType)`` for every invalid event."""
    nxt, ok = transition_tables(transitions)
    ev = events.select(
        F.col(order).alias("o"),
        F.col(key).cast("long").alias("k"),
        F.floor(F.col(order) / width).cast("long").alias("b"),
        (F.array_position(F.array(*[F.lit(t) for t in EVENT_TYPES]), F.col("eventType")) - 1)
        .cast("int").alias("e"),
    )

    def compose(pdf: pd.DataFrame) -> list[tuple]:
        state = np.arange(len(STATES))
        for e in pdf["e"].to_numpy():
            state = nxt[state, e]
        return [(int(pdf["k"].iat[0]), int(pdf["b"].iat[0]), state.tolist())]

    def starts(pdf: pd.DataFrame) -> list[tuple]:
        s, out = 0, []
        k = int(pdf["k"].iat[0])
        for b, m in zip(pdf["b"].tolist(), pdf["m"]):
            out.append((k, int(b), s))
            s = int(m[s])
        return out

    def replay(pdf: pd.DataFrame) -> list[tuple]:
        s = int(pdf["start"].iat[0])
        k = int(pdf["k"].iat[0])
        rows = []
        for o, e in zip(pdf["o"].tolist(), pdf["e"].tolist()):
            if ok[s, e]:
                s = int(nxt[s, e])
            else:
                rows.append((int(o), k, STATES[s], EVENT_TYPES[e]))
        return rows

    maps = batched.apply_per_key(ev, ["k", "b"], ["o"], compose, _MAP_SCHEMA)
    start = batched.apply_per_key(maps, ["k"], ["b"], starts, _START_SCHEMA)
    alerts = batched.apply_per_key(ev.join(start, ["k", "b"]), ["k", "b"], ["o"], replay, _ALERT_SCHEMA)
    return alerts.select(
        F.col("msgOffset").alias(order), F.col("k").cast("int").alias(key), "state", "eventType"
    )
