"""Message-topic source and sink (Kafka protocol).

Needs the Spark Kafka connector on the classpath; ``kafka_available``
tells whether it is there.  Offsets are tracked by the query checkpoint,
which replaces consumer-group commits: a restarted query resumes exactly
after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_available(spark: SparkSession) -> bool:
    try:
        spark.sparkContext._jvm.java.lang.Class.forName("org.apache.spark.sql.kafka010.KafkaSourceProvider")
        return True
    except Exception:
        return False


def _require(spark: SparkSession) -> None:
    if not kafka_available(spark):
        raise RuntimeError("the Spark Kafka connector (spark-sql-kafka) is not on the classpath")


def kafka_source(spark: SparkSession, servers: str, topic: str, starting: str = "latest") -> DataFrame:
    """Rows ``(key, value, partition, offset, timestamp)`` of a topic as a
    stream.  ``starting`` is ``earliest``, ``latest`` or a JSON offset map;
    on restart the checkpoint's offsets win."""
    _require(spark)
    raw = (
        spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
        .option("startingOffsets", starting).load()
    )
    return raw.select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        "partition", "offset", "timestamp",
    )


def kafka_sink(df: DataFrame, servers: str, topic: str, key: str, checkpoint: str):
    """A stream writer publishing ``value`` strings keyed by ``key``.

    The connector delivers at least once; the stable message key lets
    consumers drop the copies a retried batch re-sends."""
    _require(df.sparkSession)
    return (
        df.select(F.col(key).cast("string").alias("key"), F.col("value").cast("string").alias("value"))
        .writeStream.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
        .option("checkpointLocation", checkpoint)
    )
