"""Jobs over ``payments`` and the raw ``payment_lines`` messages that are not
rule-engine replays: projections, routing, unions and windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import payments as pay
from ..operators import sequences, windows
from ..sinks import files
from ..sources.tables import distinct_messages, in_even_tasks, read_table


def payments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "payments")


def distinct_payments(spark: SparkSession, root: str) -> DataFrame:
    """One row per ``transactionId`` (a repeat is one delivery twice)."""
    return payments(spark, root).dropDuplicates(["transactionId"])


def project(spark: SparkSession, root: str) -> DataFrame:
    p = payments(spark, root)
    return p.select(
        "transactionId",
        "payeeId",
        (F.col("paymentAmount") * 100).cast("long").alias("amountCents"),
        (F.col("paymentType") == "CSH").alias("isCash"),
        (F.col("ingestionTimestamp") - F.col("eventTime")).alias("delayMs"),
        F.lit("payments").alias("source"),
    )


FILTER_AFTER = dt.datetime(2026, 5, 15, tzinfo=dt.timezone.utc)


def filter_rows(spark: SparkSession, root: str, after: dt.datetime = FILTER_AFTER) -> DataFrame:
    """Payments with an even id made strictly after ``after`` (UTC)."""
    cut = int(after.timestamp() * 1000)
    return payments(spark, root).where((F.col("transactionId") % 2 == 0) & (F.col("eventTime") > cut))


def split_select(spark: SparkSession, root: str, large: str = "1000.00") -> DataFrame:
    """Tag rows even/odd and large, keep those tagged even or large."""
    p = payments(spark, root)
    parity = F.when(F.col("transactionId") % 2 == 0, F.lit("even")).otherwise(F.lit("odd"))
    big = F.when(F.col("paymentAmount") >= F.lit(large).cast("decimal(18,2)"), F.lit("large"))
    tags = F.filter(F.array(parity, big), lambda t: t.isNotNull())
    return p.select("transactionId", "paymentAmount", tags.alias("tags")).where(
        F.arrays_overlap("tags", F.array(F.lit("even"), F.lit("large")))
    )


def custom_partition(spark: SparkSession, root: str, partitions: int = 2) -> DataFrame:
    """Rows placed physically by payee parity: partition ``pmod(payeeId, 2)``."""
    p = payments(spark, root).select(
        "transactionId", "payeeId", F.pmod("payeeId", F.lit(partitions)).cast("int").alias("partitionId")
    )
    return p.repartitionById(partitions, F.col("partitionId"))


def ingest_payment_lines(spark: SparkSession, root: str) -> DataFrame:
    return pay.ingest_payment_lines(read_table(spark, root, "payment_lines"))


def union_streams(spark: SparkSession, root: str) -> DataFrame:
    typed = payments(spark, root).withColumn("origin", F.lit("payments"))
    parsed = pay.accepted_payments(ingest_payment_lines(spark, root)).withColumn("origin", F.lit("payment_lines"))
    return typed.unionByName(parsed)


def connect_comap(spark: SparkSession, root: str) -> DataFrame:
    """Two inputs of different types mapped to one schema, then unioned."""
    p = payments(spark, root).select(
        F.lit("payment").alias("side"), F.col("transactionId").alias("id"),
        F.col("payeeId").alias("party"), F.col("eventTime").alias("ts"),
    )
    o = read_table(spark, root, "product_orders").select(
        F.lit("order").alias("side"), F.col("seq").alias("id"), F.col("user").alias("party"),
        F.unix_millis("rowtime").alias("ts"),
    )
    return p.unionByName(o)


def time_attributes(spark: SparkSession, root: str, clock: Column | None = None) -> DataFrame:
    """Event time and ingestion time as timestamps, plus the processing time
    from an injectable clock (default: the current time)."""
    clock = F.current_timestamp() if clock is None else clock
    return payments(spark, root).select(
        "transactionId", F.timestamp_millis("eventTime").alias("rowtime"),
        F.timestamp_millis("ingestionTimestamp").alias("ingestTime"), clock.alias("procTime"),
    )


def observed_metrics(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    path = path or files.run_folder(spark, "observed_metrics")
    return files.observed_metrics(payments(spark, root), path)


def debug_sink(spark: SparkSession, root: str, mode: str = "discard") -> DataFrame:
    return files.debug_sink(payments(spark, root), mode)


def tumbling_global_agg(spark: SparkSession, root: str) -> DataFrame:
    p = distinct_payments(spark, root)
    g = p.groupBy(windows.tumble_start("eventTime", 2000).alias("ws")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("paymentAmount").cast("decimal(38,2)").alias("total"),
        F.max("paymentAmount").alias("maxAmount"),
    )
    return g.select(F.timestamp_millis("ws").alias("windowStart"), "payments", "total", "maxAmount")


def sliding_keyed_sum(spark: SparkSession, root: str) -> DataFrame:
    p = distinct_messages(in_even_tasks(payments(spark, root), "transactionId"), "transactionId")
    p = windows.with_sliding_windows(p, "eventTime", 2500, 500)
    g = p.groupBy("payeeId", "windowStart").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("paymentAmount").cast("decimal(38,2)").alias("total")
    )
    return g.select(
        "payeeId", F.timestamp_millis("windowStart").alias("windowStart"),
        F.timestamp_millis(F.col("windowStart") + 2500).alias("windowEnd"), "payments", "total",
    )


def sliding_count_window(spark: SparkSession, root: str) -> DataFrame:
    p = distinct_payments(spark, root)
    r = sequences.sliding_count_window(
        p, "payeeId", "paymentAmount", ["ingestionTimestamp", "transactionId"], 10, 5
    )
    return r.select("payeeId", "n", "transactionId", "rows", "total")
