"""Per-key sequence operators in arrival order.

Running totals, row numbers, count windows and step audits are all prefix
scans, so they use the two-level scan of :mod:`eventlens.operators.scan`
and stay parallel on keys that hold a large share of the rows.  Only the
top-speed trigger is a true recurrence (each firing moves the anchor) and
runs as a sorted per-key sweep in pandas.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from . import scan


def running_sum(
    df: DataFrame, value: Column | str, keys: Sequence[str], order: Sequence[str], out: str = "total",
    width: int = scan.SEQ_BUCKET,
) -> DataFrame:
    """Cumulative sum per key in order; 0 while every value so far is null."""
    r = scan.running(df, out, value, keys, order, "sum", width)
    return r.withColumn(out, F.coalesce(F.col(out), F.lit(0)).cast("long"))


def running_row_index(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], out: str = "rowIndex",
    width: int = scan.SEQ_BUCKET,
) -> DataFrame:
    return scan.row_number(df, out, keys, order, width)


def sequence_audit(
    df: DataFrame, key: str = "key", number: str = "sequenceNumber", order: str = "seq",
    width: int = scan.SEQ_BUCKET,
) -> DataFrame:
    """Steps of a per-key sequence number: exactly-once needs +1 at every
    row, at-least-once at most +1 (the first row is compared with 0)."""
    r = scan.previous(df, "previousNumber", number, [key], [order], width)
    r = r.withColumn("previousNumber", F.coalesce("previousNumber", F.lit(0)).cast("long"))
    step = F.col(number) - F.col("previousNumber")
    r = r.withColumn("exactlyOnceViolation", step != 1).withColumn(
        "atLeastOnceViolation", step > 1
    )
    return r.where(F.col("exactlyOnceViolation") | F.col("atLeastOnceViolation"))


def count_window_average(
    df: DataFrame, key: str, value: str, order: str = "seq", size: int = 2,
    width: int = scan.SEQ_BUCKET,
) -> DataFrame:
    """Integer mean (truncated toward zero) of each run of ``size``
    consecutive rows of a key; an incomplete tail gives nothing."""
    r = scan.row_number(df, "__n", [key], [order], width)
    g = r.groupBy(key, F.floor((F.col("__n") - 1) / size).alias("__g")).agg(
        F.count(F.lit(1)).alias("__c"),
        F.sum(value).alias("__s"),
        F.max(order).alias("lastSeq"),
    )
    return g.where(F.col("__c") == size).select(
        key, "lastSeq", (F.col("__s") / F.lit(size)).cast("long").alias("avgSpeed")
    )


def sliding_count_window(
    df: DataFrame, key: str, value: str, order: Sequence[str], size: int = 10, slide: int = 5,
    width: int = 86_400_000,
) -> DataFrame:
    """At every ``slide``-th row of a key, the sum of its last ``size`` rows.

    With running sums ``S(n)`` the window total is ``S(n) - S(n - size)``;
    ``S(n - size)`` is looked up by an equi-join on ``(key, n)``, which is
    unique, so a hot key does not concentrate the join.
    """
    r = scan.running_many(
        df,
        {
            "n": (F.lit(1).cast("long"), "sum"),
            "__s": (F.coalesce(F.col(value), F.lit(0)).cast("decimal(38,2)"), "sum"),
            "__c": (F.col(value).isNotNull().cast("long"), "sum"),
        },
        [key],
        order,
        width,
    )
    marks = r.where(F.col("n") % slide == 0)
    back = marks.select(
        F.col(key).alias("__bk"), (F.col("n") + size).alias("__bn"),
        F.col("__s").alias("__bs"), F.col("__c").alias("__bc"),
    )
    j = marks.join(back, (marks[key] == back["__bk"]) & (marks["n"] == back["__bn"]), "left")
    total = F.col("__s") - F.coalesce(F.col("__bs"), F.lit(0))
    cnt = F.col("__c") - F.coalesce(F.col("__bc"), F.lit(0))
    return j.select(
        key,
        "n",
        *[c for c in df.columns if c not in (key, value)],
        F.least(F.col("n"), F.lit(size)).cast("int").alias("rows"),
        F.when(cnt > 0, total).cast("decimal(38,2)").alias("total"),
    )


def keyed_collections(df: DataFrame, key: str = "key", order: str = "seq") -> DataFrame:
    """Per key: payloads in arrival order, newest first, and a map from
    sequence number to the payload of its latest row."""
    latest = df.groupBy(key, "sequenceNumber").agg(F.max_by("payload", F.col(order)).alias("p"))
    mapping = latest.groupBy(key).agg(
        F.map_from_entries(F.collect_list(F.struct("sequenceNumber", "p"))).alias("bySequence")
    )
    ordered = df.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), F.col("payload").alias("p")))).alias("l")
    ).select(key, F.transform("l", lambda x: x["p"]).alias("inOrder"))
    return ordered.join(mapping, key).select(
        key, F.reverse("inOrder").alias("newestFirst"), "inOrder", "bySequence"
    )


def window_contents(df: DataFrame, key: str, time_ms: str, size_ms: int) -> DataFrame:
    """Every row of each key's tumbling window as one list sorted by time,
    then ``seq``."""
    start = F.col(time_ms) - F.pmod(F.col(time_ms), F.lit(size_ms))
    item = F.struct(
        F.col(time_ms).alias("t"), F.col("seq").alias("s"),
        F.struct("seq", "sequenceNumber", "eventTime", "payload").alias("e"),
    )
    g = df.groupBy(key, start.alias("windowStart")).agg(F.array_sort(F.collect_list(item)).alias("l"))
    return g.select(key, "windowStart", F.transform("l", lambda x: x["e"]).alias("events"))


def window_coverage_audit(
    df: DataFrame, key: str = "key", size_ms: int = 3_600_000, slide_ms: int = 1_800_000
) -> DataFrame:
    """Gaps, falling maxima and coverage faults of sliding windows.

    Rows are copied into the ``size/slide`` windows that cover them; a gap
    is an adjacent pair (by number, then seq) differing by more than 1, a
    fall is a window whose top number is below the key's previous window's,
    and coverage flags rows not seen in exactly ``size/slide`` windows.
    """
    per = size_ms // slide_ms
    base = F.col("eventTime") - F.pmod(F.col("eventTime"), F.lit(slide_ms))
    w = df.withColumn(
        "windowStart", F.explode(F.sequence(base - (per - 1) * slide_ms, base, F.lit(slide_ms)))
    )
    in_window = Window.partitionBy(key, "windowStart").orderBy("sequenceNumber", "seq")
    gaps = (
        w.withColumn("__prev", F.lag("sequenceNumber").over(in_window))
        .where(F.col("sequenceNumber") - F.col("__prev") > 1)
        .select(F.lit("gap").alias("kind"), key, "windowStart", "seq")
    )
    tops = w.groupBy(key, "windowStart").agg(
        F.max("sequenceNumber").alias("top"),
        F.max_by("seq", F.struct("sequenceNumber", "seq")).alias("lastSeq"),
    )
    by_key = Window.partitionBy(key).orderBy("windowStart")
    falls = (
        tops.withColumn("__prevTop", F.lag("top").over(by_key))
        .where(F.col("top") < F.col("__prevTop"))
        .select(F.lit("fall").alias("kind"), key, "windowStart", F.col("lastSeq").alias("seq"))
    )
    coverage = (
        w.groupBy(key, "seq").agg(F.count(F.lit(1)).alias("c"))
        .where(F.col("c") != per)
        .select(F.lit("coverage").alias("kind"), key, F.lit(None).cast("long").alias("windowStart"), "seq")
    )
    out = gaps.unionByName(falls).unionByName(coverage)
    return out.withColumn("windowStart", F.timestamp_millis("windowStart"))


_TOP_SPEED = "fireSeq long, carId int, anchorSeq long, topSeq long, speed int, distance double, ts long"


def top_speed_step(rows: Iterable[tuple], state: list | None, trigger_m: float, evict_ms: int) -> tuple[list[tuple], list]:
    """The firings of one car's next readings (seq, speed, distance, ts), and
    its state: the anchor, the newest time and the readings young enough."""
    anchor, anchor_seq, newest, young = state or [None, None, None, []]
    young, fired = [tuple(r) for r in young], []
    for seq, speed, distance, ts in rows:
        if anchor is None:
            anchor, anchor_seq, newest = distance, seq, ts
        newest = max(newest, ts)
        young = [r for r in young if r[1] > newest - evict_ms]
        if ts > newest - evict_ms:
            young.append((-speed, ts, seq, distance))
        if distance - anchor > trigger_m:
            top = min(young)
            fired.append((seq, anchor_seq, top[2], -top[0], top[3], top[1]))
            anchor, anchor_seq = distance, seq
    return fired, [anchor, anchor_seq, newest, young]


def top_speed_windowing(
    df: DataFrame, key: str = "carId", trigger_m: float = 50.0, evict_ms: int = 10_000
) -> DataFrame:
    """Each time a car has gone more than ``trigger_m`` beyond the last
    anchor, its fastest reading among the readings so far within
    ``evict_ms`` of the newest time seen (earliest, then lowest seq, on
    ties), with the anchor.  The recurrence is sequential per car; readings
    stream past in order and only those young enough to be reported are held.
    """

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, state = None, None
        for pdf in batches:
            fired = []
            for car, rows in groupby(pdf.itertuples(index=False, name=None), key=lambda r: r[1]):
                state = state if car == last else None
                found, state = top_speed_step(((r[0], *r[2:]) for r in rows), state, trigger_m, evict_ms)
                last = car
                fired += [(f[0], car, *f[1:]) for f in found]
            yield pd.DataFrame(fired, columns=[c.split()[0] for c in _TOP_SPEED.split(", ")])

    rows = df.select("seq", key, "speed", "distance", "ts").repartition(key).sortWithinPartitions(key, "seq")
    return rows.mapInPandas(walk, _TOP_SPEED)
