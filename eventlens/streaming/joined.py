"""Joins between two live streams, and sessions of one.

Times are epoch milliseconds.  Each side has a watermark: rows later than
``delay`` behind the newest are dropped, and state that no row to come can
match is forgotten.  On input within the delay the results equal those of the
batch operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.windows import tumble_start


def _timed(rows: DataFrame, time_ms: str, delay: str, name: str) -> DataFrame:
    return rows.withColumn(name, F.timestamp_millis(time_ms)).withWatermark(name, delay)


def interval_join(
    probe: DataFrame, probe_key: str, probe_ms: str, build: DataFrame, build_key: str, build_ms: str, lower_ms: int, upper_ms: int, delay: str
) -> DataFrame:
    """Pairs with equal keys and ``build_ms + lower <= probe_ms <= build_ms + upper``.
    The two streams must not share column names."""
    p, b = _timed(probe, probe_ms, delay, "_probeAt"), _timed(build, build_ms, delay, "_buildAt")
    # The bounds on the watermarked times are what lets old rows go.
    near = F.expr(f"_probeAt >= _buildAt + interval {lower_ms} milliseconds and _probeAt <= _buildAt + interval {upper_ms} milliseconds")
    return p.join(b, (F.col(probe_key) == F.col(build_key)) & near).drop("_probeAt", "_buildAt")


def window_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, left_ms: str, right_ms: str, size_ms: int, delay: str) -> DataFrame:
    """Pairs with equal keys in the same tumbling window, with its ``windowStart``.
    The two streams must not share column names."""
    pairs = interval_join(
        left.withColumn("windowStart", tumble_start(left_ms, size_ms)), left_key, left_ms,
        right.withColumn("_window", tumble_start(right_ms, size_ms)), right_key, right_ms, -size_ms, size_ms, delay,
    )
    return pairs.where("windowStart = _window").drop("_window")


def session_summary(rows: DataFrame, key: str, time_ms: str, gap_ms: int, delay: str) -> DataFrame:
    """Start, last time and events of each key's sessions, emitted once no row to
    come can change them.  Rows exactly ``gap_ms`` apart share a session; a late
    row that closes a gap makes two sessions one."""
    timed = _timed(rows, time_ms, delay, "_at")
    sessions = timed.groupBy(F.session_window("_at", f"{gap_ms + 1} milliseconds"), key).agg(
        F.min(time_ms).alias("sessionStart"), F.max(time_ms).alias("sessionLast"), F.count("*").alias("events")
    )
    return sessions.drop("session_window")
