"""Streaming jobs that read a table directly as a stream.

Each runs the stream over everything available, stops, and reads its sink
back.  Output and checkpoint folders are fresh per run under the session's
shared checkpoint folder unless given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sinks.external import FolderBatchEndpoint
from ..sinks.files import run_folder
from ..sinks.topics import TopicWriter
from ..sources.tables import read_table
from ..sources.topics import TopicReader
from ..streaming import jobs, revised
from ..streaming.buffered import GroupedDelivery


def _folders(spark: SparkSession, name: str, out: str | None, checkpoint: str | None) -> tuple[str, str]:
    base = None if out and checkpoint else run_folder(spark, name)
    return out or f"{base}/out", checkpoint or f"{base}/checkpoint"


def sql_over_stream(spark: SparkSession, root: str, out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    out, checkpoint = _folders(spark, "sql_over_stream", out, checkpoint)
    selected = jobs.sql_over_stream(spark, jobs.table_stream(spark, root, "user_behavior"))
    jobs.run_available(selected.writeStream.format("parquet").option("checkpointLocation", checkpoint)
                       .option("path", out))
    return spark.read.parquet(out)


def bucketed_file_sink(spark: SparkSession, root: str, out: str | None = None,
                       checkpoint: str | None = None) -> DataFrame:
    """Stream orders into one folder per product; returns records per bucket
    as read back from the folders."""
    out, checkpoint = _folders(spark, "bucketed_file_sink", out, checkpoint)
    stream = jobs.table_stream(spark, root, "product_orders")
    jobs.run_available(jobs.bucketed_file_sink(stream, out, checkpoint))
    schema = stream.schema
    back = spark.read.schema(schema).parquet(out)
    return back.groupBy("product").agg(F.count(F.lit(1)).alias("rows"))


def queryable_latest(spark: SparkSession, root: str, checkpoint: str | None = None) -> DataFrame:
    """Latest record and record count per key, kept as streaming state that
    :func:`eventlens.streaming.jobs.lookup_latest` reads by key."""
    checkpoint = checkpoint or f"{run_folder(spark, 'queryable_latest')}/checkpoint"
    jobs.run_latest_per_key(jobs.table_stream(spark, root, "numbered_events"), checkpoint)
    return jobs.read_latest(spark, checkpoint)


def live_window_counts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Events per action and minute from a live stream.  Rows up to five minutes
    late revise a count; ``revisions`` says in how many later batches."""
    folder = folder or run_folder(spark, "live_window_counts")
    events = jobs.table_stream(spark, root, "user_behavior")
    revised.run_window_counts(revised.window_counts(events, "action", "ts", 60_000, "5 minutes"), folder)
    return revised.read_window_counts(spark, folder, "action")


def kafka_sink(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Publish every payment as a JSON message keyed by its payee, each once, and
    read the topic from its start as a consumer does."""
    folder = folder or run_folder(spark, "kafka_sink")
    payments = jobs.table_stream(spark, root, "payments").dropDuplicates(["transactionId"])
    messages = payments.select(F.col("payeeId").cast("string").alias("key"), F.to_json(F.struct("*")).alias("value"), "ingestionTimestamp", "transactionId")
    topic = TopicWriter(f"{folder}/topic", "payments", order=("ingestionTimestamp", "transactionId"), width=60_000)
    jobs.run_available(messages.writeStream.foreachBatch(topic).option("checkpointLocation", f"{folder}/checkpoint"))
    return TopicReader(spark, f"{folder}/ledger", "readers", "payments").unread(topic.records(spark))[0]


def buffered_sink(spark: SparkSession, root: str, folder: str | None = None, size: int = 1000) -> DataFrame:
    """Stream every payment (repeats kept) to an endpoint in groups of ``size``,
    with the remainder kept between batches, and read the deliveries back."""
    folder = folder or run_folder(spark, "buffered_sink")
    deliver = GroupedDelivery(f"{folder}/left", lambda step: FolderBatchEndpoint(f"{folder}/sent/step-{step}"), size)
    payments = jobs.table_stream(spark, root, "payments")
    jobs.run_available(payments.writeStream.foreachBatch(deliver).option("checkpointLocation", f"{folder}/checkpoint"))
    deliver.flush(spark)
    sent = spark.read.schema("groupNo bigint, row bigint").option("recursiveFileLookup", True).json(f"{folder}/sent")
    return sent.select("groupNo", F.col("row").alias("transactionId"))


def kafka_source(spark: SparkSession, root: str, topic: str = "t1", group: str = "con1") -> DataFrame:
    """What a consumer group has not read of a topic, from its last commits on,
    or from the earliest record where it has none.  The new place is committed
    to the run's own ledger."""
    records, commits = read_table(spark, root, "topic_records"), read_table(spark, root, "offset_commits")
    reader = TopicReader(spark, run_folder(spark, "kafka_source"), group, topic, commits)
    rows, offsets = reader.unread(records)
    reader.commit(offsets)
    return rows
