"""Window counts on a live stream that late rows still revise.

A window's count is written whenever a batch changes it.  Rows may come up to a
grace period behind the newest one; after it a window leaves the stream's state
and its last count stands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sinks.storage import finished
from .jobs import run_available


def window_counts(events: DataFrame, key: str, time_ms: str, size_ms: int, grace: str, record: str = "seq") -> DataFrame:
    """Distinct records of each key in tumbling windows, for update mode."""
    timed = events.withColumn("_at", F.timestamp_millis(time_ms)).withWatermark("_at", grace)
    counts = timed.dropDuplicatesWithinWatermark([record]).groupBy(F.window("_at", f"{size_ms} milliseconds"), key).count()
    return counts.select(key, F.col("window.start").alias("windowStart"), F.col("count").alias("events"))


def run_window_counts(counts: DataFrame, folder: str) -> None:
    """Consume what is there and write each batch's changed counts to its own
    folder, which a repeated batch writes again."""

    def publish(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{folder}/changes/batch-{batch_id}")

    run_available(counts.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", f"{folder}/checkpoint"))


def read_window_counts(spark: SparkSession, folder: str, key: str) -> DataFrame:
    """The last count of every window, and how many batches revised it."""
    batches = finished(spark, f"{folder}/changes", "batch-")
    changes = spark.read.parquet(*[f"{folder}/changes/batch-{n}" for n in batches])
    # Counts only grow, so the largest is the last.
    return changes.groupBy(key, "windowStart").agg(F.max("events").alias("events"), (F.count("*") - 1).alias("revisions"))
