"""Strict parsers, tables stored as folders, unfinished table versions and
time limits of streams.  All rows are made up for the test."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from eventlens.functions.orders import parse_order
from eventlens.operators.materialize import stored
from eventlens.plans import orders, streams
from eventlens.sources import tables
from eventlens.sources.lines import numbered_lines
from eventlens.streaming import jobs

_JSON = '{"transactionId": %s, "eventTime": 1, "payeeId": 2, "beneficiaryId": 3, "paymentAmount": "4.50", "paymentType": "CRD", "ingestionTimestamp": 5}'
_LINE = "1,2026-05-01 00:00:00,2,3,CSH,4.50,5"


@pytest.mark.parametrize(("key", "rest", "accepted"), [('"a"', "", True), ("7", "", False), ('"a"', "}", False), ("null", "", False)])
def test_orders_need_a_text_id_and_nothing_behind(spark, key, rest, accepted):
    value = '{"transactionId": %s, "orderTime": "2026-05-01T00:00:00Z"}%s' % (key, rest)
    row = spark.createDataFrame([(value,)], "value string").select(parse_order(F.col("value")).alias("o")).first()
    assert row.o.accepted is accepted


def _events(spark, root, parts=2):
    rows = [(i, i % 3, i, i, f"p{i}") for i in range(40)] + [(5, 2, 5, 5, "p5")]
    df = spark.createDataFrame(rows, "seq long, key long, eventTime long, sequenceNumber long, payload string")
    df.repartition(parts).write.parquet(os.path.join(root, "numbered_events.parquet"))


def test_latest_record_can_be_looked_up_between_runs(spark, scratch):
    _events(spark, scratch)
    checkpoint = os.path.join(scratch, "ck")
    got = {tuple(r) for r in streams.queryable_latest(spark, scratch, checkpoint).collect()}
    assert got == {(0, 39, 39, 39, "p39", 14), (1, 37, 37, 37, "p37", 13), (2, 38, 38, 38, "p38", 13)}
    assert tuple(jobs.lookup_latest(spark, checkpoint, 2).first()) == (2, 38, 38, 38, "p38", 13)
    more = spark.createDataFrame([(50, 2, 50, 50, "new")], "seq long, key long, eventTime long, sequenceNumber long, payload string")
    more.write.mode("append").parquet(os.path.join(scratch, "numbered_events.parquet"))
    streams.queryable_latest(spark, scratch, checkpoint)
    assert tuple(jobs.lookup_latest(spark, checkpoint, 2).first()) == (2, 50, 50, 50, "new", 14)


def test_stream_that_runs_out_of_time_raises(spark, scratch):
    _events(spark, scratch)
    writer = jobs.table_stream(spark, scratch, "numbered_events", max_files=1).writeStream.format("noop")
    with pytest.raises(TimeoutError):
        jobs.run_available(writer.option("checkpointLocation", os.path.join(scratch, "ck")), timeout_s=0.01)


def test_only_line_feeds_end_lines(spark, scratch):
    os.makedirs(os.path.join(scratch, "in"))
    with open(os.path.join(scratch, "in", "a.txt"), "w", newline="") as f:
        f.write("a\rb\nc\n")
    jobs.copy_lines(spark, *(os.path.join(scratch, x) for x in ("in", "out", "ck")))
    assert sorted(r[0] for r in spark.read.parquet(os.path.join(scratch, "out")).collect()) == ["a\rb", "c"]


def test_lines_are_numbered_over_files_and_blocks(spark, scratch):
    lines = ["" if i % 7 == 0 else f"line {i}\t\r \u00e9" * (i % 5) for i in range(500)]
    os.makedirs(os.path.join(scratch, "in"))
    for name, part in (("a", lines[:20]), ("b", lines[20:480]), ("c", []), ("d", lines[480:])):  # the largest is read first
        with open(os.path.join(scratch, "in", name), "w", newline="", encoding="utf-8") as f:
            f.writelines(x + "\n" for x in part)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        found = numbered_lines(spark, os.path.join(scratch, "in"))
        assert found.rdd.getNumPartitions() > 1
        assert sorted(map(tuple, found.collect())) == list(enumerate(lines, 1))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_unreadable_orders_are_counted(spark, scratch):
    good = '{"transactionId": "a", "orderTime": "2026-05-01T10:00:00Z", "orderItems": null}'
    rows = [(1, good), (2, "{broken"), (3, "no order")]
    messages = spark.createDataFrame(rows, "seq long, value string")
    messages.selectExpr("seq", "timestamp_millis(0) AS receivedAt", "value").write.parquet(
        f"{scratch}/order_messages.parquet"
    )
    hourly = orders.order_revenue_hourly(spark, scratch, f"{scratch}/out").collect()
    assert [r["orders"] for r in hourly] == [1]
    assert spark.read.parquet(f"{scratch}/out/metrics").first()["dropped"] == 2


def _shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = [files.apply(k).getName() for k in range(files.size())]
    return {n for n in names if n.startswith("shuffle_")}


def test_tasks_grow_in_number_with_the_table(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(tables, "TASK_ROWS", 10)
    few, many = spark.range(10 * cores), spark.range(30 * cores)
    assert tables.in_even_tasks(few, "id") is few
    spread = tables.in_even_tasks(many, "id")
    assert spread.rdd.getNumPartitions() == 3 * cores and spread.distinct().count() == 30 * cores
