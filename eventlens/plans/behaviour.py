"""Jobs over the page-view table ``user_behavior`` (and ``match_rules``).

Every function takes ``(spark, root)``, where ``root`` holds the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import joins, lateness, patterns, windows
from ..operators.materialize import reuse
from ..sinks import external
from ..sinks.files import run_folder
from ..sources.tables import distinct_messages, in_even_tasks, read_table


def behaviour(spark: SparkSession, root: str) -> DataFrame:
    """Distinct page-view messages (a repeated ``seq`` is one message)."""
    return distinct_messages(read_table(spark, root, "user_behavior"))


def event_time_labels(spark: SparkSession, root: str) -> DataFrame:
    b = behaviour(spark, root)
    t = F.timestamp_millis("ts")
    return b.select(
        "seq", "ts", t.alias("eventTime"),
        F.date_format(t, "yyyy-MM-dd HH:mm:ss.SSS").alias("tsText"), F.to_date(t).alias("day"),
    )


def bounded_watermark(spark: SparkSession, root: str) -> DataFrame:
    return lateness.bounded_watermark(behaviour(spark, root).select("seq", "ts"), 10_000)


def late_event_flags(spark: SparkSession, root: str) -> DataFrame:
    flagged = lateness.late_event_split(behaviour(spark, root).select("seq", "userId", "ts"), 3000, 10_000)
    return flagged.select("seq", "userId", "ts", "windowStart", "isLate")


def _split_late(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Write late rows to ``folder``/late and on-time counts per user and window
    to ``folder``/on_time_counts; returns the flagged rows, materialized once
    for both."""
    flagged = reuse(late_event_flags(spark, root))
    flagged.where("isLate").write.mode("overwrite").parquet(f"{folder}/late")
    flagged.where(~F.col("isLate")).groupBy("userId", "windowStart").agg(
        F.count(F.lit(1)).alias("events"), F.min("ts").alias("firstTs"), F.max("ts").alias("lastTs")
    ).write.mode("overwrite").parquet(f"{folder}/on_time_counts")
    return flagged


def late_event_split(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Flag each row late or on time and write both outputs of the split."""
    return _split_late(spark, root, folder or run_folder(spark, "late_event_split"))


def late_event_outputs(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The two outputs of the late split as written, in one result."""
    folder = folder or run_folder(spark, "late_event_outputs")
    _split_late(spark, root, folder)
    late = spark.read.parquet(f"{folder}/late").select(
        F.lit("late").alias("output"), "seq", "userId", "windowStart", F.lit(1).cast("long").alias("events"),
        F.col("ts").alias("firstTs"), F.col("ts").alias("lastTs"),
    )
    on_time = spark.read.parquet(f"{folder}/on_time_counts").withColumns(
        {"output": F.lit("onTime"), "seq": F.lit(None).cast("long")}
    )
    return late.unionByName(on_time).select(
        "output", "seq", "userId", "windowStart", (F.col("windowStart") + 3000).alias("windowEnd"), "events",
        "firstTs", "lastTs",
    )


def allowed_lateness(spark: SparkSession, root: str) -> DataFrame:
    b = behaviour(spark, root).select("seq", "action", "ts")
    return lateness.allowed_lateness(b, "action", 60_000, 300_000)


def sliding_pv_uv(spark: SparkSession, root: str) -> DataFrame:
    b = windows.with_sliding_windows(behaviour(spark, root).select("userId", "ts"), "ts", 5000, 1000)
    agg = windows.distinct_count_per_window(b, ["windowStart"], "userId")
    return agg.select("windowStart", (F.col("windowStart") + 5000).alias("windowEnd"), "pv", "uv")


def approx_hourly_uv(spark: SparkSession, root: str) -> DataFrame:
    """Hourly page views (exact) and visitors (HLL sketch, exact for small
    counts) per action; sketches merge map-side, user ids are never shuffled."""
    b = behaviour(spark, root).select("action", "userId", "ts")
    start = windows.tumble_start("ts", 3_600_000)
    g = b.groupBy("action", start.alias("ws")).agg(
        F.count(F.lit(1)).alias("pv"), F.hll_sketch_agg("userId", 14).alias("sk")
    )
    return g.select(
        "action", F.timestamp_millis("ws").alias("windowStart"), "pv",
        F.hll_sketch_estimate("sk").cast("double").alias("uvApprox"),
    )


def session_sum(spark: SparkSession, root: str) -> DataFrame:
    b = behaviour(spark, root).where(F.col("userId").isNotNull())
    s = windows.session_summary(b, "userId", "ts", 30 * 60_000, firsts=["itemId", "action"])
    return s.select(
        "userId", "sessionStart", (F.col("sessionLast") + 30 * 60_000).alias("sessionEnd"), "events",
        F.col("first_itemId").alias("firstItemId"), F.col("first_action").alias("firstAction"),
    )


def daily_user_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: page views, visitors (null user as one), sessions that
    start that day and the busiest user's share of the views."""
    b = behaviour(spark, root)
    day = F.to_date(F.timestamp_millis("ts"))
    per_user = b.groupBy(day.alias("day"), "userId").agg(F.count(F.lit(1)).alias("n"))
    daily = per_user.groupBy("day").agg(
        F.sum("n").alias("pv"),
        F.count(F.lit(1)).alias("uv"),
        F.max(F.when(F.col("userId").isNotNull(), F.col("n"))).alias("top"),
    )
    s = session_sum(spark, root).groupBy(F.to_date(F.timestamp_millis("sessionStart")).alias("day")).agg(
        F.count(F.lit(1)).alias("sessions")
    )
    return daily.join(s, "day", "left").select(
        "day", "pv", "uv", F.coalesce("sessions", F.lit(0)).alias("sessions"),
        (F.coalesce(F.col("top"), F.lit(0)) / F.col("pv")).cast("double").alias("botShare"),
    )


def trailing_range_count(spark: SparkSession, root: str) -> DataFrame:
    b = behaviour(spark, root).select("seq", "userId", "ts")
    return windows.trailing_count(b, ["userId"], "ts", 10_000).select("seq", "userId", "ts", "cnt")


def tumbling_window_summary(spark: SparkSession, root: str) -> DataFrame:
    b = distinct_messages(in_even_tasks(read_table(spark, root, "user_behavior"), "seq"))
    start = windows.tumble_start("ts", 3000)
    return b.groupBy("userId", start.alias("windowStart")).agg(
        F.count(F.lit(1)).alias("events"), F.min("ts").alias("firstTs"), F.max("ts").alias("lastTs")
    ).select("userId", "windowStart", (F.col("windowStart") + 3000).alias("windowEnd"), "events",
             "firstTs", "lastTs")


def window_join(spark: SparkSession, root: str) -> DataFrame:
    b = behaviour(spark, root).where(F.col("userId").isNotNull())
    clicks = b.where(F.col("action") == "click")
    logins = b.where(F.col("action") == "login")
    return joins.window_join(clicks, logins, "userId", "ts", 2000, "clickSeq", "loginSeq")


def interval_join(spark: SparkSession, root: str) -> DataFrame:
    orders = distinct_messages(read_table(spark, root, "product_orders")).select(
        F.col("seq").alias("orderSeq"), "user", F.unix_millis("rowtime").alias("oms")
    )
    b = behaviour(spark, root).where(F.col("userId").isNotNull()).select(
        F.col("seq").alias("behaviorSeq"), "userId", "ts"
    )
    j = joins.interval_join(orders, "user", "oms", b, "userId", "ts", 0, 10_000)
    return j.select("orderSeq", "behaviorSeq", "user", (F.col("oms") - F.col("ts")).alias("gapMs"))


def broadcast_lookup(spark: SparkSession, root: str) -> DataFrame:
    rules = read_table(spark, root, "match_rules").where(F.col("kind") == "pair")
    entries = joins.latest_entries(rules, "first", "name")
    b = behaviour(spark, root).select("seq", "action", "ts")
    return joins.as_of_lookup(b, "action", "ts", entries, "ruleName").select("seq", "action", "ruleName")


def consecutive_pattern(spark: SparkSession, root: str) -> DataFrame:
    b = behaviour(spark, root).where(F.col("userId").isNotNull()).select("seq", "userId", "action", "ts")
    return patterns.consecutive_pattern(b, read_table(spark, root, "match_rules"))


def pair_match(spark: SparkSession, root: str) -> DataFrame:
    b = behaviour(spark, root).where(F.col("userId").isNotNull()).select("seq", "userId", "action", "ts")
    return patterns.pair_match(b, read_table(spark, root, "match_rules"))


DOC_SCHEMA = "seq bigint, itemId bigint, action string, ts bigint"


def latest_per_user(spark: SparkSession, root: str) -> DataFrame:
    b = behaviour(spark, root).where(F.col("userId").isNotNull())
    latest = b.groupBy("userId").agg(F.max_by(F.struct("seq", "itemId", "action", "ts"), "seq").alias("d"))
    return latest.select(F.col("userId").cast("string").alias("docId"), "d.*")


def document_upsert_sink(spark: SparkSession, root: str, folder: str | None = None,
                         reject=None) -> DataFrame:
    """Upsert each user's latest event into a document index keyed by user
    id, then read the index back."""
    folder = folder or run_folder(spark, "document_upsert_sink")
    docs = latest_per_user(spark, root)
    external.document_upsert_sink(docs, "docId", lambda: external.FolderDocumentIndex(folder, reject))
    back = external.read_document_index(spark, folder, DOC_SCHEMA)
    return back.select("docId", "d.seq", "d.itemId", "d.action", "d.ts")


def json_feed_sink(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Send the sliding PV/UV rows as JSON messages to a feed, then read the
    feed back."""
    folder = folder or run_folder(spark, "json_feed_sink")
    rows = sliding_pv_uv(spark, root)
    msgs = rows.select(
        "windowStart",
        F.to_json(F.struct(F.col("windowStart").alias("window_start"), F.col("windowEnd").alias("window_end"),
                           "pv", "uv")).alias("message"),
    )
    external.json_feed_sink(msgs, "windowStart", lambda: external.FolderFeed(folder))
    back = spark.read.schema("key bigint, message string").json(folder)
    return back.select(F.col("key").alias("windowStart"), "message")
