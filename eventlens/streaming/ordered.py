"""Per-key logic that depends on order, over live streams.

Rows of a key are gathered from all chunks of a micro-batch, put in order of
their arrival number and handed to a step function with the key's state.  The
state lives in the query's checkpoint, so a restart goes on where it stopped.
Arrival numbers rise from batch to batch, so a row numbered no higher than the
last one of its key is a repeat and is left out; no list of seen rows is kept.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from ..operators import patterns, sequences


def in_order(rows: DataFrame, keys: list[str], order: str, step: Callable[[Iterable[tuple], object], tuple[list[tuple], object]], schema: str) -> DataFrame:
    """What ``step`` returns for each key's rows, as a stream of ``schema``.

    ``step(rows, state)`` gets the new rows as tuples in column order, without
    the keys, and the state it last returned (None at first).  It returns rows
    without the keys and the new state, which must be plain JSON data.  The
    result has the keys first.
    """
    inner = [c for c in rows.columns if c not in keys]
    out = StructType.fromDDL(schema)
    types = {f.name: f.type for f in to_arrow_schema(out)}

    def run(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last, held = (state.get[0], json.loads(state.get[1])) if state.exists else (None, None)
        new = pd.concat(list(chunks), ignore_index=True).drop_duplicates(order).sort_values(order)
        if last is not None:
            new = new[new[order] > last]
        if new.empty:
            return
        found, held = step(new[inner].itertuples(index=False, name=None), held)
        state.update((int(new[order].iloc[-1]), json.dumps(held)))
        table = pd.DataFrame([(*key, *row) for row in found], columns=list(types))
        yield table.astype({c: t.to_pandas_dtype() for c, t in types.items() if len(table) and table[c].dtype != object})

    return rows.groupBy(*keys).applyInPandasWithState(run, out, "last long, held string", "append", GroupStateTimeout.NoTimeout)


def top_speed_windowing(readings: DataFrame, trigger_m: float = 50.0, evict_ms: int = 10_000) -> DataFrame:
    """:func:`eventlens.operators.sequences.top_speed_windowing` over a stream."""
    step = lambda rows, state: sequences.top_speed_step(rows, state, trigger_m, evict_ms)
    schema = "carId int, fireSeq long, anchorSeq long, topSeq long, speed int, distance double, ts long"
    return in_order(readings.select("carId", "seq", "speed", "distance", "ts"), ["carId"], "seq", step, schema)


def _pair_step(rows: Iterable[tuple], waiting: list[int] | None) -> tuple[list[tuple], list[int]]:
    waiting, pairs = waiting or [], []
    for seq, opens, closes in rows:
        if closes:
            pairs += [(first, seq) for first in waiting]
            waiting = []
        if opens:
            waiting.append(seq)
    return pairs, waiting


def pair_match(actions: DataFrame, rules: DataFrame) -> DataFrame:
    """:func:`eventlens.operators.patterns.pair_match` over a stream of actions."""
    tagged = patterns.pair_steps(actions, rules).select("userId", "ruleName", "seq", F.col("opens"), F.col("closes"))
    return in_order(tagged, ["userId", "ruleName"], "seq", _pair_step, "userId long, ruleName string, firstSeq long, secondSeq long")
