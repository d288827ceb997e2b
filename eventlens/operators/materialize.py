"""Reusing an intermediate result that several branches of one plan read.

``reuse`` cuts the lineage with a reliable checkpoint into the shared folder
the session names in ``spark.checkpoint.dir``, so a lost executor never
forces the upstream scan and joins to run again.  Without such a folder it
falls back to a disk-backed cache, which Spark rebuilds from lineage after
a failure.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's shared checkpoint folder, registered with the context."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return conf
    return None


def reuse(df: DataFrame) -> DataFrame:
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Tables written in this block free their shuffle files as soon as they
    are complete.  Otherwise these stay on disk while later steps fill it."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as a table in the shared folder and read again: smaller
    than a checkpoint where columns repeat."""
    folder = checkpoint_dir(df.sparkSession)
    if not folder:
        return reuse(df)
    path = f"{folder}/table-{uuid.uuid4().hex}"
    with freeing_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
