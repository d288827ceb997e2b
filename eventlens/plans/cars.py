"""Jobs over car telemetry (``car_readings``) and stored addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import lateness, sequences
from ..sources.tables import distinct_messages, read_table


def readings(spark: SparkSession, root: str) -> DataFrame:
    return distinct_messages(read_table(spark, root, "car_readings"))


def count_window_average(spark: SparkSession, root: str) -> DataFrame:
    return sequences.count_window_average(readings(spark, root), "carId", "speed", "seq", 2)


def top_speed_windowing(spark: SparkSession, root: str) -> DataFrame:
    firings = sequences.top_speed_windowing(readings(spark, root))
    return firings.select("fireSeq", "carId", "speed", "distance", "ts")


def top_speed_windowing_reference(spark: SparkSession, root: str) -> DataFrame:
    """Every top-speed firing with the readings that explain it."""
    firings = sequences.top_speed_windowing(readings(spark, root))
    return firings.select("fireSeq", "carId", "anchorSeq", "topSeq", "speed")


def ascending_watermark(spark: SparkSession, root: str) -> DataFrame:
    return lateness.ascending_watermark(readings(spark, root).select("seq", "ts"))


def evolve_snapshot_schema(spark: SparkSession, root: str, default_appno: str = "123") -> DataFrame:
    """Stored address records upgraded to the current schema: records written
    before ``appno`` existed get the default; stored nulls stay null."""
    a = read_table(spark, root, "address_book")
    return a.select(
        "profileId", "num", "street", "city", "state", "zip",
        F.when(F.col("schemaVersion") == 1, F.lit(default_appno)).otherwise(F.col("appno")).alias("appno"),
        F.lit(2).alias("schemaVersion"),
    )
