"""Reading the event tables.

All readers pin the session time zone to UTC: epoch-millisecond columns are
turned into timestamps and back, and day and hour boundaries are UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One parquet table ``{root}/{name}.parquet``."""
    use_utc(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


#: Rows of a large table that one task takes where each makes several groups.
TASK_ROWS = 250_000


def in_even_tasks(df: DataFrame, key: str) -> DataFrame:
    """``df`` dealt out by ``key``, so that the rows of a task, and the groups it
    holds in memory, do not grow with the table.  A table with few rows for
    each core stays as it is."""
    tasks = df.count() // TASK_ROWS
    return df.repartition(tasks, key) if tasks > df.sparkSession.sparkContext.defaultParallelism else df


def distinct_messages(df: DataFrame, key: str = "seq") -> DataFrame:
    """Collapse re-delivered copies of one message.

    A repeated message carries the same arrival key and identical fields, so
    keeping one row per key is exact.  This is a hash shuffle on a nearly
    unique key, hence free of skew.
    """
    return df.dropDuplicates([key])
