"""Text kept in several files, read as one text with numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``lineNo`` (from 1) and ``value`` of every line under ``folder``, its
    files taken in order of their names.

    Spark reads a file in blocks, and numbers the rows of a block one after the
    other.  So only the first number and the count of each block are needed to
    place its lines: no line is moved or sorted.
    """
    lines = spark.read.option("lineSep", "\n").text(folder).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("id"),
    )
    blocks = lines.groupBy("file", "start").agg(F.min("id").alias("first"), F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.orderBy("file", "start")) - F.col("rows")  # one row a block
    blocks = blocks.select("file", "start", (before - F.col("first") + 1).alias("shift"))
    return lines.join(blocks, ["file", "start"]).select((F.col("id") + F.col("shift")).alias("lineNo"), "value")
