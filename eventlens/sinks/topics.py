"""Publishing a stream to a stored topic, each message once.

A batch's messages are written to a folder of their own and become visible all
together when its write is marked as finished.  A batch that dies half-way
shows nothing; tried again, it writes anew beside what was left, and a batch
already published is passed over.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import scan
from .storage import numbered_folders

_ATTEMPTS = 1000
RECORD_SCHEMA = "msgOffset long, topic string, partitionId int, msgKey string, value string, publishedAt timestamp"


@dataclass
class TopicWriter:
    """A ``foreachBatch`` function that appends to ``topic`` under ``folder``.

    Batches have ``key`` and ``value`` (strings) and the columns ``order``, unique
    together, which start with a number.  Equal keys share a partition and keep
    their order; a null key is a key of its own.  Offsets rise by one in each
    partition.  Rows are numbered in slices of ``width`` along the first column
    of ``order``, so that a hot partition is shared by several tasks.
    """

    folder: str
    topic: str
    order: tuple[str, ...] = ("seq",)
    width: int = scan.SEQ_BUCKET
    partitions: int = 8

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tried = numbered_folders(spark, f"{self.folder}/ends", "batch-")
        shown = self._published(spark)
        if any(n // _ATTEMPTS == batch_id for n in shown):
            return
        number = max((n for n in tried if n // _ATTEMPTS == batch_id), default=batch_id * _ATTEMPTS - 1) + 1

        dealt = batch.select(
            F.col("key").alias("msgKey"), "value", *self.order,
            F.pmod(F.xxhash64("key"), F.lit(self.partitions)).cast("int").alias("partitionId"),
        )
        # Where the next batch begins, written first: it counts once the messages are there.
        ends = dealt.groupBy("partitionId").agg(F.count("*").alias("end"))
        before = spark.createDataFrame([], "partitionId int, end long")
        if shown:
            before = spark.read.parquet(f"{self.folder}/ends/batch-{shown[-1]}")
        ends.unionByName(before).groupBy("partitionId").agg(F.sum("end").alias("end")).coalesce(1).write.parquet(f"{self.folder}/ends/batch-{number}")

        placed = scan.row_number(dealt, "nth", ["partitionId"], self.order, self.width)
        placed = placed.join(F.broadcast(before.withColumnRenamed("end", "start")), "partitionId", "left")  # one row a partition
        placed.select(
            (F.coalesce("start", F.lit(0)) + F.col("nth") - 1).alias("msgOffset"), F.lit(self.topic).alias("topic"), "partitionId",
            "msgKey", "value", F.current_timestamp().alias("publishedAt"),
        ).write.parquet(f"{self.folder}/records/batch-{number}")

    def _published(self, spark: SparkSession) -> list[int]:
        return sorted(n for n, done in numbered_folders(spark, f"{self.folder}/records", "batch-").items() if done)

    def records(self, spark: SparkSession) -> DataFrame:
        """All published messages, as ``sources.topics.TopicReader`` reads them."""
        folders = [f"{self.folder}/records/batch-{n}" for n in self._published(spark)]
        return spark.read.schema(RECORD_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], RECORD_SCHEMA)
