"""Joins over time: window joins, interval joins, as-of lookups, enrichment.

The interval join never relies on a range condition alone: both sides get
an equi-key made of the user and a time bucket as wide as the band, so a
heavy key is spread over its buckets instead of being compared
all-against-all inside one sort-merge group.
"""

from __future__ import annotations

import concurrent.futures as cf
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .windows import tumble_start


def window_join(
    left: DataFrame, right: DataFrame, key: str, time_ms: str, size_ms: int,
    left_id: str = "leftSeq", right_id: str = "rightSeq",
) -> DataFrame:
    """Every (left, right) pair with equal key in the same tumbling window."""
    l = left.select(F.col(key), tumble_start(time_ms, size_ms).alias("windowStart"),
                    F.col("seq").alias(left_id))
    r = right.select(F.col(key), tumble_start(time_ms, size_ms).alias("windowStart"),
                     F.col("seq").alias(right_id))
    return l.join(r, [key, "windowStart"])


def interval_join(
    probe: DataFrame, probe_key: str, probe_ms: str,
    build: DataFrame, build_key: str, build_ms: str,
    lower_ms: int, upper_ms: int,
) -> DataFrame:
    """Pairs with equal keys and ``build_ms + lower <= probe_ms <= build_ms + upper``.

    The build side is copied into each bucket of width ``upper - lower``
    that its band touches (at most two); the probe side sits in one bucket,
    so each matching pair meets exactly once.
    """
    width = max(upper_ms - lower_ms, 1)
    lo = F.col(build_ms) + lower_ms
    first = F.floor(lo / width)
    b = build.withColumn(
        "__bucket", F.explode(F.sequence(first, F.floor((F.col(build_ms) + upper_ms) / width)))
    )
    p = probe.withColumn("__bucket", F.floor(F.col(probe_ms) / width))
    cond = (
        (p[probe_key] == b[build_key])
        & (p["__bucket"] == b["__bucket"])
        & (p[probe_ms] >= b[build_ms] + lower_ms)
        & (p[probe_ms] <= b[build_ms] + upper_ms)
    )
    return p.join(b, cond).drop(p["__bucket"]).drop(b["__bucket"])


def latest_entries(
    changes: DataFrame, key: str, value: str, at: str = "seq"
) -> DataFrame:
    """Validity intervals ``[validFrom, validTo)`` of a last-write-wins map
    built from ``(key, value, at)`` changes (ties on ``at`` resolved by the
    larger value)."""
    w = Window.partitionBy(key).orderBy(at, value)
    latest = changes.dropDuplicates([key, at, value]).withColumn("__next", F.lead(at).over(w))
    # Several entries at the same instant: only the last one is visible.
    latest = latest.where(F.col("__next").isNull() | (F.col("__next") != F.col(at)))
    return latest.select(
        F.col(key).alias("entryKey"), F.col(value).alias("entryValue"),
        F.col(at).alias("validFrom"), F.col("__next").alias("validTo"),
    )


def as_of_lookup(
    df: DataFrame, key: str, time_ms: str, entries: DataFrame, out: str, max_entries: int = 100_000
) -> DataFrame:
    """Left join each row to the entry valid for its key at its time.

    The entry table is a changelog of a small map; it is broadcast only
    after its size is checked.
    """
    e = F.broadcast(entries) if entries.count() <= max_entries else entries
    cond = (
        (df[key] == e["entryKey"])
        & (e["validFrom"] <= df[time_ms])
        & (e["validTo"].isNull() | (df[time_ms] < e["validTo"]))
    )
    j = df.join(e, cond, "left")
    return j.withColumnRenamed("entryValue", out).drop("entryKey", "validFrom", "validTo")


def key_mod_lookup(n: int) -> str:
    """The demonstration lookup: ``key-`` and the number modulo 10."""
    return f"key-{n % 10}"


def async_enrich(
    df: DataFrame,
    column: str,
    lookup: Callable[[int], str] = key_mod_lookup,
    capacity: int = 20,
    timeout_s: float = 10.0,
    out: str = "result",
) -> DataFrame:
    """Enrich rows through a slow per-row lookup with at most ``capacity``
    calls in flight per task and a timeout per call, in input order.

    A call's clock starts when the call does, so waiting for a free place does
    not count.  A call that exceeds the timeout yields null for its row (it is
    never dropped or repeated) and keeps its place until it returns.
    """
    schema = T.StructType(df.schema.fields + [T.StructField(out, T.StringType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def call(key: int, began: cf.Future) -> str:
            began.set_result(time.monotonic())
            return lookup(key)

        def result(began: cf.Future, answer: cf.Future) -> str | None:
            left = began.result() + timeout_s - time.monotonic()
            try:
                return answer.result(timeout=max(left, 0))
            except cf.TimeoutError:
                return None

        with cf.ThreadPoolExecutor(max_workers=capacity) as pool:
            for pdf in batches:
                calls = []
                for key in pdf[column].tolist():
                    began = cf.Future()
                    calls.append(None if pd.isna(key) else (began, pool.submit(call, int(key), began)))
                yield pdf.assign(**{out: [c and result(*c) for c in calls]})

    return df.mapInPandas(run, schema)
