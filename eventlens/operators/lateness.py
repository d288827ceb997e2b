"""Watermarks and late data in batch replay.

A watermark is a running maximum of event time in arrival order minus a
tolerance.  Over a whole table it is a prefix scan with no key, computed in
two levels (per arrival bucket, then across bucket maxima) so it never
funnels the table through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import scan
from .windows import tumble_start


def seen_before(df: DataFrame, time_ms: str = "ts", order: str = "seq", out: str = "maxSeen",
                width: int = scan.SEQ_BUCKET) -> DataFrame:
    """Maximum event time over all rows that arrived earlier (null first)."""
    return scan.running(df, out, time_ms, [], [order], "max", width, exclusive=True)


def bounded_watermark(df: DataFrame, delay_ms: int, time_ms: str = "ts", order: str = "seq") -> DataFrame:
    """Per row: watermark after it (highest time so far minus the delay) and
    its lateness against the watermark just before it."""
    s = seen_before(df, time_ms, order)
    after = F.greatest(F.col("maxSeen"), F.col(time_ms)) - delay_ms
    late = F.coalesce(F.greatest(F.col("maxSeen") - delay_ms - F.col(time_ms), F.lit(0)), F.lit(0))
    return s.select(order, time_ms, after.alias("watermark"), late.cast("long").alias("lateness"))


def ascending_watermark(df: DataFrame, time_ms: str = "ts", order: str = "seq") -> DataFrame:
    """Zero-tolerance watermark: highest time seen before the row minus
    1 ms, and whether the row is below a time already seen."""
    s = seen_before(df, time_ms, order)
    return s.select(
        order,
        time_ms,
        (F.col("maxSeen") - 1).alias("watermark"),
        F.coalesce(F.col(time_ms) < F.col("maxSeen"), F.lit(False)).alias("outOfOrder"),
    )


def late_event_split(
    df: DataFrame, size_ms: int, delay_ms: int, time_ms: str = "ts", order: str = "seq"
) -> DataFrame:
    """Flag rows whose tumbling window had closed (``end - 1 <= watermark``)
    when they arrived.  An old row whose window is still open is on time."""
    s = seen_before(df, time_ms, order)
    start = tumble_start(time_ms, size_ms)
    wm = F.col("maxSeen") - delay_ms
    late = F.coalesce(start + size_ms - 1 <= wm, F.lit(False))
    return s.withColumn("windowStart", start).withColumn("isLate", late).drop("maxSeen")


def allowed_lateness(
    df: DataFrame, key: str, size_ms: int, grace_ms: int, time_ms: str = "ts", order: str = "seq",
    delay_ms: int = 1,
) -> DataFrame:
    """Per key and window: counted rows, counted rows that revised an already
    emitted window, and rows dropped after the grace period."""
    s = seen_before(df, time_ms, order)
    start = tumble_start(time_ms, size_ms)
    wm = F.col("maxSeen") - delay_ms
    closes = start + size_ms - 1
    dropped = F.coalesce(closes + grace_ms <= wm, F.lit(False))
    revision = F.coalesce(closes <= wm, F.lit(False)) & ~dropped
    flagged = s.select(key, start.alias("ws"), dropped.alias("d"), revision.alias("r"))
    return flagged.groupBy(key, "ws").agg(
        F.sum((~F.col("d")).cast("long")).alias("events"),
        F.sum(F.col("r").cast("long")).alias("revisions"),
        F.sum(F.col("d").cast("long")).alias("dropped"),
    ).select(key, F.timestamp_millis("ws").alias("windowStart"), "events", "revisions", "dropped")
