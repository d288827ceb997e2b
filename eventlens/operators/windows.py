"""Time windows: tumbling, sliding and gap sessions.

Windows are ``[start, end)`` aligned to the epoch, and empty windows emit
nothing.  Tumbling starts are integer arithmetic on epoch milliseconds
(``t - pmod(t, size)``), which keeps the projection inside code
generation; sliding windows copy each row into the ``size / slide``
windows that cover it.  Aggregations are plain ``groupBy`` so Spark
combines partial aggregates before the shuffle, which absorbs hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from . import scan


def tumble_start(ms: Column | str, size_ms: int) -> Column:
    t = F.col(ms) if isinstance(ms, str) else ms
    return t - F.pmod(t, F.lit(size_ms))


def epoch_ms(ts: Column | str) -> Column:
    return F.unix_millis(F.col(ts) if isinstance(ts, str) else ts)


def sliding_starts(ms: Column | str, size_ms: int, slide_ms: int) -> Column:
    """Array of the starts of every sliding window containing ``ms``."""
    last = tumble_start(ms, slide_ms)
    return F.sequence(last - (size_ms // slide_ms - 1) * slide_ms, last, F.lit(slide_ms))


def with_sliding_windows(df: DataFrame, ms: str, size_ms: int, slide_ms: int) -> DataFrame:
    if size_ms % slide_ms:
        raise ValueError("window size must be a multiple of the slide")
    return df.withColumn("windowStart", F.explode(sliding_starts(ms, size_ms, slide_ms)))


def distinct_count_per_window(
    df: DataFrame, window_cols: Sequence[str], who: str, rows: str = "pv", visitors: str = "uv"
) -> DataFrame:
    """Row count and exact distinct ``who`` per window, a null ``who``
    counting as one visitor.  Two chained aggregates: the first collapses
    each (window, visitor) map-side, so raw rows never meet in one task."""
    per_visitor = df.groupBy(*window_cols, who).agg(F.count(F.lit(1)).alias("__n"))
    return per_visitor.groupBy(*window_cols).agg(
        F.sum("__n").alias(rows), F.count(F.lit(1)).alias(visitors)
    )


def sessions(
    df: DataFrame,
    key: str,
    time_ms: str,
    gap_ms: int,
    tiebreak: str = "seq",
    width: int = 86_400_000,
) -> DataFrame:
    """Number each key's gap sessions: a row opens a new session when it is
    more than ``gap_ms`` after the key's previous row in ``(time, seq)``
    order (exactly one gap apart still joins).  Adds ``sessionNo``.

    Both the previous-row lookup and the session counter are two-level
    scans, so one very active key is still split across tasks.
    """
    prev = scan.previous(df, "__prevT", time_ms, [key], [time_ms, tiebreak], width)
    opens = (F.col("__prevT").isNull() | (F.col(time_ms) - F.col("__prevT") > gap_ms)).cast("long")
    numbered = scan.running(prev.withColumn("__open", opens), "sessionNo", "__open", [key],
                            [time_ms, tiebreak], "sum", width)
    return numbered.drop("__prevT", "__open")


def session_summary(
    df: DataFrame, key: str, time_ms: str, gap_ms: int, firsts: Sequence[str] = (), sums: Sequence[str] = (),
    tiebreak: str = "seq",
) -> DataFrame:
    """One row per session: start, last time, row count, fields of the first
    row and sums.  All aggregates are partial, so a huge session of one key
    is combined map-side."""
    s = sessions(df, key, time_ms, gap_ms, tiebreak)
    order = F.struct(F.col(time_ms), F.col(tiebreak))
    aggs = [
        F.min(time_ms).alias("sessionStart"),
        F.max(time_ms).alias("sessionLast"),
        F.count(F.lit(1)).alias("events"),
    ]
    aggs += [F.min_by(F.col(c), order).alias(f"first_{c}") for c in firsts]
    aggs += [F.sum(c).alias(f"sum_{c}") for c in sums]
    return s.groupBy(key, "sessionNo").agg(*aggs)


def trailing_count(
    df: DataFrame, keys: Sequence[str], time_ms: str, lookback_ms: int, out: str = "cnt",
    bucket_ms: int = 3_600_000,
) -> DataFrame:
    """For each row, rows of the same key with time in ``[t - lookback, t]``,
    every tie included.

    Time is cut into buckets at least as wide as the look-back; a row within
    ``lookback`` of its bucket's end is also copied into the next bucket as
    context, so each frame is complete inside one ``(key, bucket)``
    partition and one busy key is spread over its buckets.
    """
    width = max(bucket_ms, lookback_ms)
    b = F.floor(F.col(time_ms) / width)
    own = df.withColumn("__b", b).withColumn("__own", F.lit(True))
    ctx = df.where(F.col(time_ms) >= (b + 1) * width - lookback_ms).withColumn("__b", b + 1).withColumn(
        "__own", F.lit(False)
    )
    frame = Window.partitionBy(*keys, "__b").orderBy(time_ms).rangeBetween(-lookback_ms, 0)
    counted = own.unionByName(ctx).withColumn(out, F.count(F.lit(1)).over(frame))
    return counted.where("__own").drop("__b", "__own")
