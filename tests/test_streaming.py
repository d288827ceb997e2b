"""Streams run in two available-now rounds over files added in arrival
order equal the batch result.  All rows are made up for the test."""

from __future__ import annotations

import os
import random
import struct
import time

from pyspark.sql import functions as F

from eventlens.functions.binary import alert_line, decode_machine_messages
from eventlens.operators import statemachine
from eventlens.streaming import dashboard, jobs

from .compare import spark_rows


def _add_file(spark, df, folder, name):
    """Write one parquet file into the watched folder with a later mtime."""
    tmp = os.path.join(folder + "-staging", name)
    df.coalesce(1).write.parquet(tmp)
    part = [p for p in os.listdir(tmp) if p.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    dst = os.path.join(folder, name + ".parquet")
    os.replace(os.path.join(tmp, part), dst)
    now = time.time() + len(os.listdir(folder)) * 0.01
    os.utime(dst, (now, now))


def test_windowed_word_count_stream_equals_batch(spark, scratch):
    rnd = random.Random(3)
    rows = [(i, 1_000_000 + i * 700, " ".join(rnd.choice(["a", "b", "C", ""]) for _ in range(3)))
            for i in range(60)]
    closing = [(10**9, 10**12, "end")]
    watched, out, ck = (os.path.join(scratch, n) for n in ("in", "out", "ck"))
    schema = "seq long, arrivedMs long, line string"
    _add_file(spark, spark.createDataFrame(rows[:30], schema), watched, "f0")
    jobs.run_windowed_word_count(spark, watched, out, ck)
    _add_file(spark, spark.createDataFrame(rows[30:], schema), watched, "f1")
    _add_file(spark, spark.createDataFrame(closing, schema), watched, "f2")
    jobs.run_windowed_word_count(spark, watched, out, ck, max_files=1)
    got = spark.read.parquet(out)
    batch = spark.createDataFrame(rows, schema).select(
        F.timestamp_millis(F.col("arrivedMs") - F.pmod("arrivedMs", F.lit(5000))).alias("windowStart"),
        F.explode(F.split(F.regexp_replace("line", "[ \\t\\n\\x0B\\f\\r]+$", ""), "[ \\t\\n\\x0B\\f\\r]", -1))
        .alias("word"),
        "line",
    ).where(~F.col("line").rlike("^[ \\t\\n\\x0B\\f\\r]+$")).groupBy("word", "windowStart").count()
    assert spark_rows(got, ["word", "windowStart", "count"]) == spark_rows(batch, ["word", "windowStart", "count"])


def test_state_machine_monitor_resumes_state(spark, scratch):
    rnd = random.Random(4)
    msgs = [(i, None, struct.pack("<ii", rnd.choice([7, 8]), rnd.randrange(7))) for i in range(120)]
    schema = "msgOffset long, receivedAt timestamp, message binary"
    watched, out, ck = (os.path.join(scratch, n) for n in ("in", "out", "ck"))
    _add_file(spark, spark.createDataFrame(msgs[:50], schema), watched, "f0")
    jobs.run_state_machine_monitor(spark, watched, out, ck)
    _add_file(spark, spark.createDataFrame(msgs[50:], schema), watched, "f1")
    jobs.run_state_machine_monitor(spark, watched, out, ck)
    got = spark.read.parquet(out)
    events = decode_machine_messages(spark.createDataFrame(msgs, schema)).where("valid")
    batch = statemachine.state_machine_alerts(events, width=16).select(
        "msgOffset", alert_line(F.col("sourceAddress"), F.col("state"), F.col("eventType")).alias("report")
    )
    assert spark_rows(got, ["msgOffset", "report"]) == spark_rows(batch, ["msgOffset", "report"])


def test_state_has_no_more_parts_than_cores(spark, scratch):
    rows = spark.createDataFrame([(1, 1000, "a b"), (2, 9000, "c")], "seq long, arrivedMs long, line string")
    _add_file(spark, rows, os.path.join(scratch, "in"), "f0")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        jobs.run_windowed_word_count(spark, *(os.path.join(scratch, n) for n in ("in", "out", "ck")))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "60"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    parts = [n for n in os.listdir(os.path.join(scratch, "ck", "state", "0")) if n.isdigit()]
    assert 0 < len(parts) <= max(4, spark.sparkContext.defaultParallelism) < 60


def test_repeated_machine_messages_change_no_state(spark, scratch):
    schema = "msgOffset long, receivedAt timestamp, message binary"
    msgs = [(i, None, struct.pack("<ii", 7, i * i % 7)) for i in range(40)]
    watched, out, ck = (os.path.join(scratch, n) for n in ("in", "out", "ck"))
    _add_file(spark, spark.createDataFrame(msgs[:20] + msgs[5:9], schema), watched, "f0")
    jobs.run_state_machine_monitor(spark, watched, out, ck)
    _add_file(spark, spark.createDataFrame(msgs[10:], schema), watched, "f1")
    jobs.run_state_machine_monitor(spark, watched, out, ck)
    events = decode_machine_messages(spark.createDataFrame(msgs, schema)).where("valid")
    found = sorted(r.msgOffset for r in spark.read.parquet(out).collect())
    assert found == sorted(r.msgOffset for r in statemachine.state_machine_alerts(events).collect())
    assert os.listdir(os.path.join(ck, "state")) == ["0"]  # no second store of seen messages


def test_dashboard_counts_each_message_once_over_two_runs(spark, scratch):
    rnd = random.Random(5)
    rows = [(k, rnd.choice([None, 1, 2, 3]), k * 300 + rnd.randrange(3000)) for k in range(200)]
    schema, watched, state = "seq long, userId long, ts long", os.path.join(scratch, "in"), os.path.join(scratch, "state")
    for k, part in enumerate([rows[:120] + rows[:5], rows[110:]]):
        _add_file(spark, spark.createDataFrame(part, schema), watched, f"f{k}")
        dashboard.run_dashboard(spark, watched, state, spark.createDataFrame([], schema).schema)
    users = {}
    for _, user, ts in rows:
        for start in range(ts - ts % 1000 - 4000, ts - ts % 1000 + 1, 1000):
            users.setdefault(start, []).append(user)
    want = sorted((start + 5000, start, len(u), len(set(u))) for start, u in users.items())
    found = dashboard.read_documents(spark, state).select("windowEnd", "windowStart", "pv", "uv")
    assert sorted(map(tuple, found.collect())) == want
