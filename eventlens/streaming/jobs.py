"""Structured Streaming jobs.

Every job reads files as an unbounded source, keeps its progress and state
in a checkpoint folder, and writes through an exactly-once file sink (or a
``foreachBatch`` keyed by batch id), so stopping and restarting never loses
or repeats output.  ``run_available`` drives a job over whatever input is
there now and returns when it is consumed, which is how a scheduled,
resumable job is run.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from ..functions import binary
from ..functions.text import whitespace_tokens
from ..operators.statemachine import STATES, TRANSITIONS, transition_tables
from ..functions.binary import EVENT_TYPES
from ..sinks.storage import is_folder


@contextmanager
def state_by_cores(spark: SparkSession) -> Iterator[None]:
    """Streams started in this block split their state once per core.

    Every batch opens and saves each part of the state, so many small parts
    cost more than the rows.  A checkpoint keeps the number it began with.
    """
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(before), max(4, spark.sparkContext.defaultParallelism))))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def run_available(writer, timeout_s: float | None = None) -> None:
    """Start a configured ``DataStreamWriter`` with an available-now trigger
    and wait until it has consumed its input.  With a time limit, a run that
    is not done by then is stopped and raises ``TimeoutError``; the next run
    goes on from its checkpoint."""
    query = writer.trigger(availableNow=True).start()
    try:
        done = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination() is None
    finally:
        if query.isActive:
            query.stop()
    if not done:
        raise TimeoutError(f"the stream had not consumed its input after {timeout_s} s")


def table_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """A parquet table (or a folder of its parts) read as a stream."""
    table = f"{root.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(table).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_folder(spark, table):
        return reader.parquet(table)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)  # streams read folders only


def parquet_folder_stream(spark: SparkSession, folder: str, schema, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def line_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Text files added to ``folder`` as a stream of lines (``value``)."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.text(folder)


def copy_lines(spark: SparkSession, source: str, out: str, checkpoint: str, max_files: int | None = None) -> None:
    """Consume every line file in ``source`` into parquet under ``out``."""
    writer = line_stream(spark, source, max_files).writeStream.format("parquet").option(
        "checkpointLocation", checkpoint
    ).option("path", out)
    run_available(writer)


TIMED_LINE = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("arrivedMs", T.LongType()), T.StructField("line", T.StringType())]
)


def windowed_word_count(lines: DataFrame, size: str = "5 seconds") -> DataFrame:
    """Whitespace tokens counted per tumbling window of arrival time.

    Arrival time is monotone, so the watermark has no delay; a window is
    emitted (append mode) once a later line has arrived."""
    t = lines.select(
        F.timestamp_millis("arrivedMs").alias("arrived"), F.explode(whitespace_tokens(F.col("line"))).alias("word")
    )
    g = t.withWatermark("arrived", "0 seconds").groupBy(F.window("arrived", size), "word").count()
    return g.select("word", F.col("window.start").alias("windowStart"), "count")


def run_windowed_word_count(spark: SparkSession, source: str, out: str, checkpoint: str,
                            max_files: int | None = None) -> None:
    """One resumable run: count what is new in ``source`` and stop."""
    lines = parquet_folder_stream(spark, source, TIMED_LINE, max_files).dropDuplicates(["seq"])
    writer = windowed_word_count(lines).writeStream.outputMode("append").format("parquet").option(
        "checkpointLocation", checkpoint
    ).option("path", out)
    with state_by_cores(spark):
        run_available(writer)


MACHINE_SCHEMA = T.StructType(
    [T.StructField("msgOffset", T.LongType()), T.StructField("receivedAt", T.TimestampType()),
     T.StructField("message", T.BinaryType())]
)
_ALERT_LINES = T.StructType([T.StructField("msgOffset", T.LongType()), T.StructField("report", T.StringType())])


def _machine_step(key, batches, state):
    """Advance one address's state over a micro-batch (sorted by offset).
    Messages up to the last offset seen are repeats."""
    nxt, ok = transition_tables(TRANSITIONS)
    pdf = pd.concat(list(batches), ignore_index=True).drop_duplicates("msgOffset").sort_values("msgOffset")
    s, last = state.get if state.exists else (0, None)
    if last is not None:
        pdf = pdf[pdf["msgOffset"] > last]
    if pdf.empty:
        return
    rows = []
    for o, e, addr in zip(pdf["msgOffset"], pdf["e"], pdf["sourceAddress"]):
        if ok[s, e]:
            s = int(nxt[s, e])
        else:
            rows.append((int(o), int(addr), STATES[s], EVENT_TYPES[e]))
    state.update((s, int(pdf["msgOffset"].iloc[-1])))
    yield pd.DataFrame(rows, columns=["msgOffset", "sourceAddress", "state", "eventType"])


def state_machine_monitor(messages: DataFrame) -> DataFrame:
    """Alert lines for invalid transitions.  Each address's state and last
    offset are kept in the checkpointed state store, so a restart resumes it.
    Messages come in offset order, so no list of seen offsets is kept."""
    d = messages.select("msgOffset", binary.decode_event(F.col("message")).alias("x"))
    v = d.where("x.valid").select(
        "msgOffset", F.col("x.sourceAddress").alias("sourceAddress"),
        (F.array_position(F.array(*[F.lit(t) for t in EVENT_TYPES]), F.col("x.eventType")) - 1).cast("int").alias("e"),
    )
    out = T.StructType(
        [T.StructField("msgOffset", T.LongType()), T.StructField("sourceAddress", T.IntegerType()),
         T.StructField("state", T.StringType()), T.StructField("eventType", T.StringType())]
    )
    alerts = v.groupBy("sourceAddress").applyInPandasWithState(
        _machine_step, out, "state int, last long", "append", GroupStateTimeout.NoTimeout
    )
    return alerts.select(
        "msgOffset", binary.alert_line(F.col("sourceAddress"), F.col("state"), F.col("eventType")).alias("report")
    )


def run_state_machine_monitor(spark: SparkSession, source: str, out: str, checkpoint: str,
                              max_files: int | None = None) -> None:
    stream = parquet_folder_stream(spark, source, MACHINE_SCHEMA, max_files)
    writer = state_machine_monitor(stream).writeStream.outputMode("append").format("parquet").option(
        "checkpointLocation", checkpoint
    ).option("path", out)
    with state_by_cores(spark):
        run_available(writer)


def bucketed_file_sink(orders: DataFrame, out: str, checkpoint: str):
    """Orders written under one folder per product value; the file sink
    commits files only when a micro-batch commits."""
    return (
        orders.dropDuplicates(["seq"]).writeStream.format("parquet").partitionBy("product")
        .option("checkpointLocation", checkpoint).option("path", out)
    )


def latest_per_key(events: DataFrame) -> DataFrame:
    """Per key: its newest record and how many distinct records it has seen,
    kept as streaming aggregation state."""
    d = events.dropDuplicates(["seq"])
    g = d.groupBy("key").agg(
        F.max_by(F.struct("seq", "eventTime", "sequenceNumber", "payload"), "seq").alias("latest"),
        F.count(F.lit(1)).alias("records"),
    )
    return g.select(
        "key", F.col("latest.seq").alias("latestSeq"), "latest.eventTime", "latest.sequenceNumber",
        "latest.payload", "records",
    )


def run_latest_per_key(events: DataFrame, checkpoint: str) -> None:
    """Keep ``latest_per_key`` up to date in the state under ``checkpoint``."""
    writer = latest_per_key(events).writeStream.outputMode("update").format("noop")
    run_available(writer.option("checkpointLocation", checkpoint))


def read_latest(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The row of every key for the records read so far, from outside the job.

    It comes straight from the stream's saved state, so a run writes only the
    keys that changed.
    """
    state = spark.read.format("statestore").option("operatorId", 0).load(checkpoint)
    latest = "value.valueWithExtremumOrdering"
    return state.select(
        "key.key", F.col(f"{latest}.seq").alias("latestSeq"), f"{latest}.eventTime", f"{latest}.sequenceNumber",
        f"{latest}.payload", F.col("value.count").alias("records"),
    )


def lookup_latest(spark: SparkSession, checkpoint: str, key: int) -> DataFrame:
    """``read_latest`` for one key."""
    return read_latest(spark, checkpoint).where(F.col("key") == key)


def sql_over_stream(spark: SparkSession, events: DataFrame, view: str = "behaviour_stream") -> DataFrame:
    """Register a stream as a view and select from it with SQL."""
    events.dropDuplicates(["seq"]).createOrReplaceTempView(view)
    return spark.sql(f"SELECT seq, userId, itemId, ts FROM {view} WHERE action = 'bug'")
