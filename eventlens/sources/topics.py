"""Reading stored message topics as consumer groups do.

A topic is a table of records (topic, partitionId, msgOffset, msgKey, value,
publishedAt).  A group starts where it last committed, at the earliest record,
or after the latest, and commits how far it has come after each run, so the
next run returns only newer records.  Offsets rise within a partition, with
gaps.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sinks.storage import finished, numbered_folders

COMMIT_SCHEMA = "commitSeq long, groupId string, topic string, partitionId int, nextOffset long"


@dataclass
class TopicReader:
    """One group's place in one topic.

    ``commits`` (COMMIT_SCHEMA) are those made so far; later ones are kept
    under ``ledger``.  The latest commit of a partition counts, also when it
    goes back.  Partitions without one start at ``otherwise``: ``earliest`` or
    ``latest``.
    """

    spark: SparkSession
    ledger: str
    group: str
    topic: str
    commits: DataFrame | None = None
    otherwise: str = "earliest"

    def _commits(self) -> DataFrame:
        made = [f"{self.ledger}/commit-{n}" for n in finished(self.spark, self.ledger, "commit-")]
        found = self.spark.read.schema(COMMIT_SCHEMA).parquet(*made) if made else self.spark.createDataFrame([], COMMIT_SCHEMA)
        found = found if self.commits is None else found.unionByName(self.commits)
        return found.where((F.col("groupId") == self.group) & (F.col("topic") == self.topic))

    def committed(self) -> dict[int, int]:
        """The first offset not yet read, for each partition with a commit."""
        latest = self._commits().groupBy("partitionId").agg(F.max_by("nextOffset", "commitSeq"))
        return dict(latest.collect())  # one row a partition

    def _ends(self, records: DataFrame) -> dict[int, int]:
        held = records.where(F.col("topic") == self.topic).groupBy("partitionId").agg(F.max("msgOffset") + 1)
        return dict(held.collect())

    def unread(self, records: DataFrame, start: str = "committed") -> tuple[DataFrame, dict[int, int]]:
        """The records from ``start`` (committed, earliest or latest) up to what
        is there now, and the offsets to commit once they are handled.

        The offsets are constants in the filter, so files and row groups that
        hold only records read before are skipped.
        """
        if {start, self.otherwise} - {"committed", "earliest", "latest"}:
            raise ValueError(f"a reader cannot start at {start}, otherwise {self.otherwise}")
        ends = self._ends(records)
        places = self.committed() if start == "committed" else {}
        fallback = self.otherwise if start == "committed" else start
        wanted: Column = F.lit(False)
        for partition, end in ends.items():
            inside = (F.col("partitionId") == partition) & (F.col("msgOffset") < end)
            if partition in places:
                inside &= F.col("msgOffset") >= places[partition]
            elif fallback == "latest":
                continue
            wanted |= inside
        rows = records.where((F.col("topic") == self.topic) & wanted).select(
            F.col("msgKey").alias("key"), "value", F.col("partitionId").alias("partition"), F.col("msgOffset").alias("offset"),
            F.col("publishedAt").alias("timestamp"),
        )
        # A commit beyond the last record stays where it is.
        return rows, {p: max(end, places.get(p, end)) for p, end in ends.items()}

    def commit(self, offsets: dict[int, int]) -> None:
        """Note that everything before ``offsets`` has been handled."""
        last = self._commits().agg(F.max("commitSeq")).first()[0] or 0
        at = max(int(time.time() * 1000), last + 1)
        rows = self.spark.createDataFrame([(at, self.group, self.topic, p, o) for p, o in offsets.items()], COMMIT_SCHEMA)
        number = max(numbered_folders(self.spark, self.ledger, "commit-"), default=-1) + 1
        rows.coalesce(1).write.parquet(f"{self.ledger}/commit-{number}")
