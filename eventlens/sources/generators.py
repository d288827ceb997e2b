"""Generated inputs: literal rule sets, key-by-time tick grids, sequences.

The grids are built with ``spark.range`` and integer arithmetic on the
executors, so their size costs nothing on the driver.
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RULE_SCHEMA = T.StructType(
    [
        T.StructField("ruleId", T.IntegerType()),
        T.StructField("ruleState", T.StringType()),
        T.StructField("groupingKeyNames", T.ArrayType(T.StringType())),
        T.StructField("aggregateFieldName", T.StringType()),
        T.StructField("aggregatorFunctionType", T.StringType()),
        T.StructField("limitOperatorType", T.StringType()),
        T.StructField("limit", T.DecimalType(38, 6)),
        T.StructField("windowMinutes", T.IntegerType()),
    ]
)

# The static default rule set: id, state, grouping keys, field, function,
# operator, limit, window minutes.
DEFAULT_RULES = [
    (1, "ACTIVE", ["payeeId", "beneficiaryId"], "paymentAmount", "SUM", "GREATER", Decimal("20000000"), 43200),
    (2, "PAUSE", ["paymentType"], "COUNT_ALL", "SUM", "LESS", Decimal("300"), 1440),
    (3, "ACTIVE", ["beneficiaryId"], "paymentAmount", "SUM", "GREATER_EQUAL", Decimal("10000000"), 1440),
    (4, "ACTIVE", ["paymentType"], "COUNT_WITH_RESET", "SUM", "GREATER_EQUAL", Decimal("100"), 1440),
]


def default_rules(spark: SparkSession) -> DataFrame:
    """The default rules as literal rows, for a static rule source."""
    return spark.createDataFrame(DEFAULT_RULES, RULE_SCHEMA)


def keyed_tick_table(
    spark: SparkSession,
    keys: int,
    rate: float,
    duration_s: int,
    offset_s: int,
    payload: str = "tick",
) -> DataFrame:
    """Rows ``(key, rowtime, payload)`` for keys ``0..keys-1`` every
    ``floor(1000 / rate)`` ms from ``offset_s`` seconds after the epoch for
    ``duration_s`` seconds."""
    # Exact decimal arithmetic: 1000 // 0.2 in binary floating point is 4999.
    step = int(Fraction(1000) // Fraction(str(rate)))
    ticks = -(-duration_s * 1000 // step)
    grid = spark.range(0, keys * ticks)
    key = (F.col("id") % keys).cast("int")
    i = F.floor(F.col("id") / keys)
    rowtime = F.timestamp_millis(F.lit(offset_s * 1000) + i * step)
    return grid.select(key.alias("key"), rowtime.alias("rowtime"), F.lit(payload).alias("payload"))


def sequence_source(spark: SparkSession, a: int, b: int, instances: int = 1) -> DataFrame:
    """Every integer ``a..b`` once per parallel instance ``0..instances-1``."""
    width = b - a + 1
    grid = spark.range(0, instances * width)
    return grid.select(
        F.floor(F.col("id") / width).cast("int").alias("instance"),
        (F.col("id") % width + a).alias("n"),
    )
