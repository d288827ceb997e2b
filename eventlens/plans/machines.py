"""Jobs over the binary ``machine_messages`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import binary
from ..operators import statemachine, windows
from ..sources.tables import read_table


def decoded(spark: SparkSession, root: str) -> DataFrame:
    return binary.decode_machine_messages(read_table(spark, root, "machine_messages"))


def ingest_binary_events(spark: SparkSession, root: str) -> DataFrame:
    return decoded(spark, root).select("msgOffset", "valid", "sourceAddress", "eventType")


def valid_events(spark: SparkSession, root: str) -> DataFrame:
    return decoded(spark, root).where("valid")


def state_machine_alerts(spark: SparkSession, root: str) -> DataFrame:
    return statemachine.state_machine_alerts(valid_events(spark, root))


def alert_report(spark: SparkSession, root: str) -> DataFrame:
    a = state_machine_alerts(spark, root)
    return a.select("msgOffset", binary.alert_line(F.col("sourceAddress"), F.col("state"), F.col("eventType"))
                    .alias("report"))


def machine_alert_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per address and hour of arrival: valid events, alerts and their ratio."""
    ev = valid_events(spark, root)
    alerts = state_machine_alerts(spark, root).select("msgOffset", F.lit(1).alias("alert"))
    j = ev.join(alerts, "msgOffset", "left")
    hour = windows.tumble_start(F.unix_millis("receivedAt"), 3_600_000)
    g = j.groupBy("sourceAddress", hour.alias("ws")).agg(
        F.count(F.lit(1)).alias("events"), F.count("alert").alias("alerts")
    )
    return g.select(
        "sourceAddress", F.timestamp_millis("ws").alias("windowStart"), "events", "alerts",
        (F.col("alerts") / F.col("events")).cast("double").alias("alertRate"),
    )


def key_and_partition_counts(spark: SparkSession, root: str, partitions: int = 128) -> DataFrame:
    """Rows per source address, per producing partition and in total, in one
    grouping-sets aggregate (one pass, partial aggregation map-side)."""
    ev = valid_events(spark, root).select(
        F.col("sourceAddress").cast("long").alias("address"),
        F.pmod("msgOffset", F.lit(partitions)).alias("partition"),
    )
    g = ev.groupingSets([["address"], ["partition"], []], "address", "partition").agg(
        F.count(F.lit(1)).alias("rows"), F.grouping_id().alias("gid")
    )
    level = F.when(F.col("gid") == 1, "key").when(F.col("gid") == 2, "partition").otherwise("all")
    ident = F.when(F.col("gid") == 1, F.col("address")).when(F.col("gid") == 2, F.col("partition"))
    return g.select(level.alias("level"), ident.alias("id"), "rows")
