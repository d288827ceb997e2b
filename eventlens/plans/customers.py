"""Jobs about what users look at and buy, for analysts and recommendations.

Every function takes ``(spark, root)``, where ``root`` holds the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.windows import tumble_start
from .behaviour import behaviour
from .orders import orders

HALF_HOUR = 1_800_000


def _clicks(spark: SparkSession, root: str) -> DataFrame:
    b = behaviour(spark, root).where((F.col("action") == "click") & F.col("userId").isNotNull())
    return b.select("seq", "userId", "itemId", "ts")


def _also_in_next(df: DataFrame, width: int) -> DataFrame:
    """Rows in time buckets of ``width``, each also (``own`` false) in the next
    bucket, which then holds everything up to ``width`` before its own rows."""
    bucket = F.floor(F.col("ts") / width)
    copies = F.array(F.struct(bucket.alias("bucket"), F.lit(True).alias("own")),
                     F.struct((bucket + 1).alias("bucket"), F.lit(False).alias("own")))
    return df.withColumn("c", F.explode(copies)).select(*df.columns, "c.*")


def _top(df: DataFrame, group: str, best: str, tie: str, n: int = 10) -> DataFrame:
    ranked = Window.partitionBy(group).orderBy(F.desc(best), tie)
    return df.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= n)


def top_items_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Each hour's ten most viewed items."""
    views = behaviour(spark, root).groupBy(tumble_start("ts", 3_600_000).alias("ws"), "itemId").agg(
        F.count(F.lit(1)).alias("views")
    )
    return _top(views, "ws", "views", "itemId").select(
        F.timestamp_millis("ws").alias("windowStart"), "rank", "itemId", "views"
    )


def item_recall(spark: SparkSession, root: str) -> DataFrame:
    """For each item the ten items that most users click next within half an hour."""
    by_user = Window.partitionBy("userId", "bucket").orderBy("ts", "seq")
    steps = _also_in_next(_clicks(spark, root), HALF_HOUR).select(
        "userId", "own", "ts", F.col("itemId").alias("nextItemId"),
        F.lag("itemId").over(by_user).alias("itemId"), F.lag("ts").over(by_user).alias("before"),
    ).where(F.col("own") & (F.col("ts") - F.col("before") <= HALF_HOUR) & (F.col("itemId") != F.col("nextItemId")))
    pairs = steps.select("itemId", "nextItemId", "userId").distinct().groupBy("itemId", "nextItemId").agg(
        F.count(F.lit(1)).alias("users")
    )
    return _top(pairs, "itemId", "users", "nextItemId").select("itemId", "rank", "nextItemId", "users")


def order_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Each order with the item its user last clicked in the half hour before it.

    Clicks and orders are walked together in time order, so a user with many
    of both costs their sum, not their product."""
    clicks = _also_in_next(_clicks(spark, root), HALF_HOUR).select(
        "userId", "bucket", "ts", F.struct("ts", "seq", "itemId").alias("click")
    )
    bought = orders(spark, root).select(
        F.col("user").alias("userId"), F.floor(F.col("ms") / HALF_HOUR).alias("bucket"), F.col("ms").alias("ts"),
        F.struct("seq", "amount").alias("order"),
    )
    so_far = Window.partitionBy("userId", "bucket").orderBy("ts").rangeBetween(Window.unboundedPreceding, 0)
    last = clicks.unionByName(bought, allowMissingColumns=True).withColumn("last", F.max("click").over(so_far))
    near = F.col("last.ts") >= F.col("ts") - HALF_HOUR
    return last.where(F.col("order").isNotNull()).select(
        F.col("order.seq").alias("orderSeq"), F.col("userId").alias("user"), "order.amount",
        F.when(near, F.col("last.seq")).alias("clickSeq"), F.when(near, F.col("last.itemId")).alias("itemId"),
        F.when(near, F.col("ts") - F.col("last.ts")).alias("lagMs"),
    )


def user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One profile per user: activity, favourite category, orders and spending."""
    daily = behaviour(spark, root).where(F.col("userId").isNotNull()).groupBy(
        "userId", F.floor(F.col("ts") / 86_400_000).alias("day"), F.lower(F.trim("category")).alias("category")
    ).agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("first"), F.max("ts").alias("last"))
    activity = daily.groupBy("userId").agg(
        F.sum("n").alias("events"), F.count_distinct("day").alias("activeDays"),
        F.min("first").alias("firstTs"), F.max("last").alias("lastTs"),
    )
    favourite = daily.where(F.col("category").isNotNull()).groupBy("userId", "category").agg(
        F.sum("n").alias("n")
    ).groupBy("userId").agg(F.min_by("category", F.struct(-F.col("n"), "category")).alias("topCategory"))
    spending = orders(spark, root).where(F.col("user").isNotNull()).groupBy(F.col("user").alias("userId")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("spend")
    )
    both = activity.join(favourite, "userId", "left").join(spending, "userId", "full")
    return both.select(
        "userId", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("events", "activeDays")], "firstTs", "lastTs",
        "topCategory", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("orders", "spend")],
    )
