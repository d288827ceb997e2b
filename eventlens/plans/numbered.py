"""Jobs over the per-key numbered events (``numbered_events``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import joins, sequences
from ..sources.generators import sequence_source as number_range
from ..sources.tables import distinct_messages, read_table


def numbered(spark: SparkSession, root: str) -> DataFrame:
    return distinct_messages(read_table(spark, root, "numbered_events"))


def running_text_length(spark: SparkSession, root: str) -> DataFrame:
    n = numbered(spark, root).select("seq", "key", F.coalesce(F.length("payload"), F.lit(0)).alias("len"))
    return sequences.running_sum(n, "len", ["key"], ["seq"], "totalLength").select("seq", "key", "totalLength")


def running_row_index(spark: SparkSession, root: str) -> DataFrame:
    n = numbered(spark, root).select("seq", "key")
    return sequences.running_row_index(n, ["key"], ["seq"]).select("seq", "key", "rowIndex")


def sequence_audit(spark: SparkSession, root: str) -> DataFrame:
    n = numbered(spark, root).select("seq", "key", "sequenceNumber")
    return sequences.sequence_audit(n).select(
        "seq", "key", "previousNumber", "sequenceNumber", "exactlyOnceViolation", "atLeastOnceViolation"
    )


def keyed_collections(spark: SparkSession, root: str) -> DataFrame:
    return sequences.keyed_collections(numbered(spark, root))


def window_contents(spark: SparkSession, root: str) -> DataFrame:
    return sequences.window_contents(numbered(spark, root), "key", "eventTime", 3_600_000)


def window_coverage_audit(spark: SparkSession, root: str) -> DataFrame:
    return sequences.window_coverage_audit(numbered(spark, root)).select("kind", "key", "windowStart", "seq")


def async_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Look up ``key-(n mod 10)`` for each event through a bounded-concurrency
    client, then count rows per result."""
    n = numbered(spark, root).select("seq", "sequenceNumber")
    enriched = joins.async_enrich(n, "sequenceNumber")
    return enriched.groupBy("result").agg(F.count(F.lit(1)).alias("rows"))


def sequence_source(spark: SparkSession, root: str) -> DataFrame:
    """Counters from 1 to the highest sequence number seen, one per key, as
    every parallel instance of a counting source would emit them."""
    stats = numbered(spark, root).agg(
        F.max("sequenceNumber").alias("b"), F.countDistinct("key").alias("p")
    ).collect()[0]
    return number_range(spark, 1, int(stats["b"] or 0), max(int(stats["p"] or 1), 1))
