"""Small golden and boundary cases for the operators.

All rows here are made up for the test.
"""

from __future__ import annotations

import random
import time
import tracemalloc
from decimal import Decimal

from pyspark.sql import functions as F

from eventlens.functions.binary import decode_event, encode_event
from eventlens.operators import joins, lateness, patterns, sequences, statemachine, windows, words
from eventlens.rules import log


def test_tokenize_words_splits_on_non_ascii(spark):
    df = spark.createDataFrame([(1, "Café x_1")], "seq long, line string")
    got = [r["word"] for r in words.tokens(df, "words").orderBy("pos").collect()]
    assert got == ["caf", "x_1"]


def test_tokenize_whitespace_keeps_inner_empties(spark):
    df = spark.createDataFrame([(1, " a  b "), (2, ""), (3, " \t ")], "seq long, line string")
    rows = words.tokens(df, "whitespace").orderBy("seq", "pos").collect()
    assert [(r["seq"], r["word"]) for r in rows] == [(1, ""), (1, "a"), (1, ""), (1, "b"), (2, "")]


def test_interval_join_band_is_inclusive(spark):
    right = spark.createDataFrame([(1, 0)], "k long, t long")
    left = spark.createDataFrame([(1, -1), (1, 0), (1, 10000), (1, 10001)], "k2 long, t2 long")
    got = joins.interval_join(left, "k2", "t2", right, "k", "t", 0, 10000)
    assert sorted(r["t2"] for r in got.collect()) == [0, 10000]


def test_trailing_count_includes_ties(spark):
    df = spark.createDataFrame([(1, 1, 0), (2, 1, 0), (3, 1, 10000), (4, 1, 10001)], "seq long, u long, ts long")
    got = windows.trailing_count(df, ["u"], "ts", 10000, bucket_ms=10000).orderBy("seq").collect()
    assert [r["cnt"] for r in got] == [2, 2, 3, 2]


def test_sliding_count_window(spark):
    df = spark.createDataFrame([(i, 1, Decimal(1)) for i in range(17)], "seq long, k long, v decimal(18,2)")
    got = sequences.sliding_count_window(df, "k", "v", ["seq"], 10, 5, width=4).orderBy("n").collect()
    assert [(r["n"], r["rows"], int(r["total"])) for r in got] == [(5, 5, 5), (10, 10, 10), (15, 10, 10)]


def test_count_window_average(spark):
    df = spark.createDataFrame([(i, 1, v) for i, v in enumerate([3, 5, 7, 4, 2])], "seq long, c int, s int")
    got = sequences.count_window_average(df, "c", "s", "seq", 2).orderBy("lastSeq").collect()
    assert [r["avgSpeed"] for r in got] == [4, 5]


def test_top_speed_fires_past_trigger(spark):
    rows = [(1, 7, 60, 0.0, 1000), (2, 7, 60, 50.0, 2000), (3, 7, 40, 51.0, 3000), (4, 7, 70, 102.0, 4000)]
    df = spark.createDataFrame(rows, "seq long, carId int, speed int, distance double, ts long")
    got = sequences.top_speed_windowing(df).orderBy("fireSeq").collect()
    assert [(r["fireSeq"], r["ts"]) for r in got] == [(3, 1000), (4, 4000)]
    assert [(r["anchorSeq"], r["topSeq"]) for r in got] == [(1, 1), (3, 4)]


def test_waiting_for_a_place_is_not_a_lookup_timeout(spark):
    def lookup(n):
        time.sleep(1.5 if n == 0 else 0.05)
        return str(n)

    df = spark.createDataFrame([(i,) for i in range(20)], "n long").coalesce(1)
    got = joins.async_enrich(df, "n", lookup, capacity=1, timeout_s=1.0).collect()
    assert [r["result"] for r in got] == [None] + [str(i) for i in range(1, 20)]


def test_sessions_join_at_exactly_one_gap(spark):
    df = spark.createDataFrame([(1, 1, 0), (2, 1, 3), (3, 1, 7)], "seq long, k long, t long")
    got = windows.session_summary(df, "k", "t", 3).orderBy("sessionStart").collect()
    assert [(r["sessionStart"], r["sessionLast"], r["events"]) for r in got] == [(0, 3, 2), (7, 7, 1)]


def test_late_split_uses_window_end(spark):
    df = spark.createDataFrame([(1, 1000), (2, 14000), (3, 14001), (4, 2000), (5, 3500)], "seq long, ts long")
    got = lateness.late_event_split(df, 3000, 10000).orderBy("seq").collect()
    assert [r["isLate"] for r in got] == [False, False, False, True, False]


def test_pv_uv_null_user_is_one_visitor(spark):
    df = spark.createDataFrame([(1, 0), (1, 0), (2, 0), (None, 0)], "u long, w long")
    got = windows.distinct_count_per_window(df, ["w"], "u").collect()[0]
    assert (got["pv"], got["uv"]) == (4, 3)


def test_state_machine_keeps_state_on_invalid_event(spark):
    evs = [(i, 1, t) for i, t in enumerate(["a", "g", "b", "e", "g", "d"])]
    df = spark.createDataFrame(evs, "msgOffset long, sourceAddress int, eventType string")
    got = statemachine.state_machine_alerts(df, width=2).orderBy("msgOffset").collect()
    assert [(r["state"], r["eventType"]) for r in got] == [("W", "g"), ("Initial", "d")]


def _rules(spark, rows):
    return spark.createDataFrame(rows, "seq long, kind string, name string, first string, second string")


def test_consecutive_pattern(spark):
    acts = [(i + 1, 9, a, 100 + i) for i, a in enumerate(["add", "view", "leave", "add", "leave"])]
    df = spark.createDataFrame(acts, "seq long, userId long, action string, ts long")
    got = patterns.consecutive_pattern(df, _rules(spark, [(0, "pattern", "p", "add", "leave")]), width=2)
    assert [r["seq"] for r in got.collect()] == [5]


def test_pair_match(spark):
    acts = [(i + 1, 9, a, 100 + i) for i, a in enumerate(["A", "A", "B", "B"])]
    df = spark.createDataFrame(acts, "seq long, userId long, action string, ts long")
    got = patterns.pair_match(df, _rules(spark, [(0, "pair", "r", "A", "B")]), width=2)
    assert sorted((r["firstSeq"], r["secondSeq"]) for r in got.collect()) == [(1, 3), (2, 3)]
    same = spark.createDataFrame([(i + 1, 9, "A", 100 + i) for i in range(3)], "seq long, userId long, action string, ts long")
    got = patterns.pair_match(same, _rules(spark, [(0, "pair", "r", "A", "A")]), width=2)
    assert sorted((r["firstSeq"], r["secondSeq"]) for r in got.collect()) == [(1, 2), (2, 3)]


def test_sequence_audit(spark):
    df = spark.createDataFrame([(i + 1, 1, n) for i, n in enumerate([1, 2, 2, 5])], "seq long, key long, sequenceNumber long")
    got = sequences.sequence_audit(df, width=2).orderBy("seq").collect()
    assert [(r["previousNumber"], r["sequenceNumber"], r["exactlyOnceViolation"], r["atLeastOnceViolation"])
            for r in got] == [(2, 2, True, False), (2, 5, True, True)]


def test_binary_round_trip(spark):
    df = spark.createDataFrame([(bytes.fromhex("0100FF0A02000000"),), (bytes.fromhex("0100FF0A09000000"),),
                                (bytes.fromhex("0100FF0A020000"),), (None,)], "m binary")
    got = df.select(decode_event(F.col("m")).alias("e")).select("e.*").collect()
    assert [r["valid"] for r in got] == [True, False, False, False]
    assert got[0]["eventType"] == "c" and got[0]["sourceAddress"] == 0x0AFF0001
    again = df.limit(1).select(decode_event(F.col("m")).alias("e"), "m").select(
        (encode_event(F.col("e.sourceAddress"), F.col("e.eventType")) == F.col("m")).alias("same"))
    assert again.collect()[0]["same"]


def _moves(df, capsys) -> int:
    """How many times rows of ``df`` are dealt out by a key."""
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.count("Exchange hashpartitioning")


def test_approx_hourly_uv_is_close(spark, sf001):
    from eventlens.plans import behaviour

    from .compare import duck

    got = {(r["action"], r["windowStart"]): (r["pv"], r["uvApprox"]) for r in
           behaviour.approx_hourly_uv(spark, sf001).collect()}
    exact = duck(sf001).execute(
        "WITH b AS (SELECT DISTINCT * FROM user_behavior) "
        "SELECT action, time_bucket(INTERVAL 1 HOUR, epoch_ms(ts)) AS w, count(*), count(DISTINCT userId) "
        "FROM b GROUP BY 1, 2").fetchall()
    assert len(exact) == len(got)
    for action, w, pv, uv in exact:
        gpv, approx = got[(action, w)]
        assert gpv == pv
        if uv < 50:
            assert approx == uv
        else:
            assert abs(approx - uv) <= 0.05 * uv
