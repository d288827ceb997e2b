"""Live joins and sessions, grouped delivery, and consumer groups, over input
that arrives in parts.  All rows are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventlens.operators import joins, patterns, sequences, windows
from eventlens.sinks.external import FolderBatchEndpoint
from eventlens.sinks.topics import TopicWriter
from eventlens.sources.topics import TopicReader
from eventlens.streaming import joined, jobs, ordered, revised
from eventlens.streaming.buffered import GroupedDelivery

LEFT, RIGHT = "seq long, user long, t long", "seq2 long, user2 long, t2 long"


def _arrivals(seed: int, n: int = 300) -> list[tuple]:
    """(seq, user, time) with times up to 8 seconds behind the newest."""
    r = random.Random(seed)
    return [(i, r.choice([1, 1, 2, 3]), 1_000_000 + i * 900 - r.choice([0, 0, 500, 8000])) for i in range(n)]


def _run(spark, make, parts: list[dict], scratch: str, schemas: dict) -> tuple:
    """Run the stream once for each part of the input, restarting in between."""
    rows, state = [], []
    for k, part in enumerate(parts):
        for name, some in part.items():
            spark.createDataFrame(some, schemas[name]).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")
        streams = {n: jobs.parquet_folder_stream(spark, f"{scratch}/{n}", s, 1) for n, s in schemas.items()}
        writer = make(**streams).writeStream.option("checkpointLocation", f"{scratch}/checkpoint").format("parquet").option("path", f"{scratch}/out")
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        state.append(sum(op.numRowsTotal for op in query.lastProgress.stateOperators))
    return spark.read.parquet(f"{scratch}/out"), state


def _parts(rows: list, n: int) -> list[list]:
    return [rows[len(rows) * k // n : len(rows) * (k + 1) // n] for k in range(n)]


def test_live_joins_equal_batch_and_forget_old_rows(spark, scratch):
    left, right = _arrivals(1), _arrivals(2)
    parts = [{"a": a, "b": b} for a, b in zip(_parts(left, 3), _parts(right, 3))]
    a, b = spark.createDataFrame(left, LEFT), spark.createDataFrame(right, RIGHT)
    found, state = _run(spark, lambda a, b: joined.interval_join(a, "user", "t", b, "user2", "t2", 0, 5000, "10 seconds"), parts, f"{scratch}/i", {"a": LEFT, "b": RIGHT})
    want = joins.interval_join(a, "user", "t", b, "user2", "t2", 0, 5000)
    pairs = lambda df: Counter(df.select("seq", "seq2").collect())
    assert pairs(found) == pairs(want) and want.count() > 100
    assert state[-1] < 200  # of 600 rows read
    found, _ = _run(spark, lambda a, b: joined.window_join(a, b, "user", "user2", "t", "t2", 2000, "10 seconds"), parts, f"{scratch}/w", {"a": LEFT, "b": RIGHT})
    same = (F.col("user") == F.col("user2")) & (F.floor(F.col("t") / 2000) == F.floor(F.col("t2") / 2000))
    assert pairs(found) == pairs(a.join(b, same))


def test_a_late_row_joins_two_sessions(spark, scratch):
    rows = [(1, 1, 100_000), (2, 1, 104_000), (3, 1, 112_000), (4, 2, 112_001)]
    late = [(5, 1, 108_000)]  # exactly one gap from both sides
    closing = [(9, 9, 10_000_000)]
    schemas = {"a": LEFT}
    found, state = _run(spark, lambda a: joined.session_summary(a, "user", "t", 4000, "20 seconds"), [{"a": rows}, {"a": late}, {"a": closing}], scratch, schemas)
    got = sorted(tuple(r) for r in found.select("user", "sessionStart", "sessionLast", "events").collect())
    assert got == [(1, 100_000, 112_000, 4), (2, 112_001, 112_001, 1)]
    assert state[-1] == 1
    batch = windows.session_summary(spark.createDataFrame(rows + late, LEFT), "user", "t", 4000)
    assert got == sorted(tuple(r) for r in batch.select("user", "sessionStart", "sessionLast", "events").collect())


@pytest.mark.parametrize("cuts", [2, 5])
def test_ordered_streams_equal_batch(spark, scratch, cuts):
    r = random.Random(cuts)
    cars = [(i, r.choice([1, 2]), r.randint(40, 130), i * 9.5, 1_000_000 + i * 700 - r.choice([0, 0, 3000])) for i in range(200)]
    schemas = {"a": "seq long, carId int, speed int, distance double, ts long"}
    parts = _parts(cars, cuts)
    parts = [{"a": r.sample(p + before[-2:], len(p) + len(before[-2:]))} for before, p in zip([[], *parts], parts)]  # some rows come twice
    found, _ = _run(spark, lambda a: ordered.top_speed_windowing(a), parts, f"{scratch}/cars", schemas)
    want = sequences.top_speed_windowing(spark.createDataFrame(cars, schemas["a"]))
    assert Counter(found.select(want.columns).collect()) == Counter(want.collect()) and want.count() > 20

    acts = [(i + 1, r.choice([1, 2]), r.choice(["x", "y", "z"]), i * 10) for i in range(300)]
    rules = spark.createDataFrame(
        [(0, "pair", "xy", "x", "y"), (0, "pair", "zz", "z", "z"), (1500, "pair", "xy", "y", "x")],
        "seq long, kind string, name string, first string, second string",
    )
    schemas = {"a": "seq long, userId long, action string, ts long"}
    found, _ = _run(spark, lambda a: ordered.pair_match(a, rules), [{"a": p} for p in _parts(acts, cuts)], f"{scratch}/acts", schemas)
    want = patterns.pair_match(spark.createDataFrame(acts, schemas["a"]), rules)
    assert Counter(found.collect()) == Counter(want.collect()) and want.count() > 50


def test_groups_fill_up_over_batches(spark, scratch):
    sent = lambda: spark.read.schema("groupNo long, row long").option("recursiveFileLookup", True).json(f"{scratch}/sent")
    deliver = GroupedDelivery(f"{scratch}/left", lambda step: FolderBatchEndpoint(f"{scratch}/sent/{step}"), 10, lanes=2)
    rows = [(i // 2,) for i in range(147)]
    batches = [spark.createDataFrame(rows[a:b], "transactionId long") for a, b in ((0, 7), (7, 60), (60, 147))]
    for k, batch in enumerate(batches):
        deliver(batch, k)
    assert {r["count"] for r in sent().groupBy("groupNo").count().collect()} == {10}
    deliver(batches[2], 2)  # a restart repeats the last batch
    deliver.flush(spark)
    deliver.flush(spark)
    assert Counter(r.row for r in sent().collect()) == Counter(i for (i,) in rows)
    sizes = sorted(r["count"] for r in sent().groupBy("groupNo").count().collect())
    assert all(s == 10 for s in sizes[2:]) and len(sizes) <= 16


def test_a_failed_batch_sends_the_same_groups_again(spark, scratch):
    class Failing(FolderBatchEndpoint):
        def deliver(self, group_no, rows):
            super().deliver(group_no, rows)
            raise ConnectionError("made up")

    batch = spark.range(95).withColumnRenamed("id", "transactionId")
    factory = lambda kind: lambda step: kind(f"{scratch}/sent/{step}")
    with pytest.raises(Exception):
        GroupedDelivery(f"{scratch}/left", factory(Failing), 10, lanes=1)(batch, 0)
    again = GroupedDelivery(f"{scratch}/left", factory(FolderBatchEndpoint), 10, lanes=1)
    again(batch, 0)
    again.flush(spark)
    rows = spark.read.schema("groupNo long, row long").option("recursiveFileLookup", True).json(f"{scratch}/sent").collect()
    assert sorted(r.row for r in rows) == list(range(95))


def test_groups_read_on_from_their_commits(spark, scratch):
    schema = "msgOffset long, topic string, partitionId int, msgKey string, value string, publishedAt timestamp"
    record = lambda offset, partition, topic="t": (offset, topic, partition, None, f"{partition}-{offset}", None)
    first = [record(o, p) for p in (0, 1, 2) for o in (10 + p, 20 + p, 50 + p)] + [record(99, 0, "other")]
    commits = spark.createDataFrame([
        (1, "g", "t", 0, 51), (2, "g", "t", 0, 15), (3, "G", "t", 0, 99), (4, "g", "other", 0, 99), (5, "g", "t", 1, 1000),
    ], "commitSeq long, groupId string, topic string, partitionId int, nextOffset long")
    reader = TopicReader(spark, f"{scratch}/ledger", "g", "t", commits)
    values = lambda rows: sorted(r.value for r in rows.collect())
    records = spark.createDataFrame(first, schema)
    rows, offsets = reader.unread(records)
    assert rows.columns == ["key", "value", "partition", "offset", "timestamp"]
    assert values(rows) == ["0-20", "0-50", "2-12", "2-22", "2-52"]  # 0 went back, 1 is ahead, 2 has no commit
    assert values(reader.unread(records)[0]) == values(rows)  # nothing committed yet
    reader.commit(offsets)
    more = records.unionByName(spark.createDataFrame([record(60, 0), record(61, 1), record(1001, 1), record(7, 3)], schema))
    rows, offsets = reader.unread(more)
    assert values(rows) == ["0-60", "1-1001", "3-7"]
    reader.commit(offsets)
    assert values(reader.unread(more)[0]) == []
    assert len(values(reader.unread(more, "earliest")[0])) == 13 and values(reader.unread(more, "latest")[0]) == []
    fresh = TopicReader(spark, f"{scratch}/new", "new", "t", otherwise="latest")
    rows, offsets = fresh.unread(records)
    fresh.commit(offsets)
    assert values(rows) == [] and values(fresh.unread(more)[0]) == ["0-60", "1-1001", "1-61"]
    with pytest.raises(ValueError):
        reader.unread(records, "yesterday")


def test_late_rows_revise_windows_until_the_grace_ends(spark, scratch):
    schema = "seq long, action string, ts long"
    parts = [
        [(1, "a", 1_000), (2, "a", 2_000), (3, "b", 61_000)],
        [(2, "a", 2_000), (4, "a", 3_000), (5, "a", 200_000)],  # one repeated, one late
        [(6, "a", 900_000)],
        [(7, "a", 4_000), (8, "a", 901_000)],  # the first is too late
    ]
    for part in parts:
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        events = jobs.parquet_folder_stream(spark, f"{scratch}/in", schema)
        revised.run_window_counts(revised.window_counts(events, "action", "ts", 60_000, "5 minutes"), f"{scratch}/counts")
    found = revised.read_window_counts(spark, f"{scratch}/counts", "action")
    found = found.select("action", F.unix_millis("windowStart"), "events", "revisions").collect()
    assert sorted(map(tuple, found)) == [("a", 0, 3, 1), ("a", 180_000, 1, 0), ("a", 900_000, 2, 1), ("b", 60_000, 1, 0)]
    left = spark.read.format("statestore").option("operatorId", 0).load(f"{scratch}/counts/checkpoint")
    assert left.count() == 1  # the windows before are forgotten


def test_messages_of_a_failed_batch_stay_hidden(spark, scratch):
    topic = TopicWriter(f"{scratch}/topic", "t", partitions=3)
    batch = lambda a, b: spark.range(a, b).selectExpr("if(id % 3 = 0, null, string(id % 5)) AS key", "string(id) AS value", "id AS seq")
    values = lambda: sorted(int(r.value) for r in topic.records(spark).collect())
    assert values() == []
    topic(batch(0, 40), 0)
    broken = batch(40, 60).withColumn("value", F.expr("if(seq = 55, raise_error('made up'), value)"))
    with pytest.raises(Exception, match="made up"):
        topic(broken, 1)
    assert values() == list(range(40))
    topic(batch(40, 60), 1)
    topic(batch(40, 60), 1)  # a restart repeats the last batch
    topic(batch(60, 61), 2)
    assert values() == list(range(61))
    rows = topic.records(spark).orderBy("partitionId", "msgOffset").collect()
    for p in {r.partitionId for r in rows}:
        own = [r for r in rows if r.partitionId == p]
        assert [r.msgOffset for r in own] == list(range(len(own)))
        assert [int(r.value) for r in own] == sorted(int(r.value) for r in own)
    assert len({(r.msgKey, r.partitionId) for r in rows}) == len({r.msgKey for r in rows})
