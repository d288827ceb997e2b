"""Jobs over the product orders (``product_orders``) and the nested order
messages (``order_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import orders as order_fns
from ..operators import sequences, windows
from ..sinks import external, files
from ..sources.generators import keyed_tick_table as tick_grid
from ..sources.tables import distinct_messages, read_table


def orders(spark: SparkSession, root: str) -> DataFrame:
    """Distinct orders (a repeated ``seq`` is one message) with epoch ms."""
    o = distinct_messages(read_table(spark, root, "product_orders"))
    return o.withColumn("ms", F.unix_millis("rowtime"))


def running_sum(spark: SparkSession, root: str) -> DataFrame:
    o = orders(spark, root).select("seq", "user", "amount")
    return sequences.running_sum(o, "amount", ["user"], ["seq"]).select("seq", "user", "amount", "total")


def group_sum_having(spark: SparkSession, root: str) -> DataFrame:
    o = orders(spark, root)
    return o.groupBy("user").agg(F.sum("amount").alias("total")).where(F.col("total") >= 500)


def replicate_rows(spark: SparkSession, root: str, copies: int = 4) -> DataFrame:
    """Every order (repeats kept) fanned out to ``copies`` parallel copies,
    then summed per product: counts and sums are ``copies`` times the plain
    ones.  The fan-out is an ``explode``, not a join."""
    o = read_table(spark, root, "product_orders")
    fanned = o.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    return fanned.groupBy("product").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("amountSum")
    )


UNION_ALL_FILTERED_SQL = """
SELECT seq, user, product, amount, 'amount' AS branch FROM orders_all WHERE amount > 90
UNION ALL
SELECT seq, user, product, amount, 'lamp' AS branch FROM orders_all WHERE product = 'lamp'
"""


def union_all_filtered(spark: SparkSession, root: str) -> DataFrame:
    read_table(spark, root, "product_orders").createOrReplaceTempView("orders_all")
    return spark.sql(UNION_ALL_FILTERED_SQL)


def classify_group_mean(spark: SparkSession, root: str, target: int = 50) -> DataFrame:
    o = orders(spark, root).where(F.col("amount").isNotNull())
    g = o.groupBy("product", windows.tumble_start("ms", 3_600_000).alias("ws")).agg(
        (F.sum("amount") / F.count(F.lit(1))).cast("long").alias("meanAmount")
    )
    return g.select(
        "product", F.timestamp_millis("ws").alias("windowStart"), "meanAmount",
        F.when(F.col("meanAmount") == target, 1).otherwise(99).alias("label"),
    )


def tumbling_keyed_sum(spark: SparkSession, root: str) -> DataFrame:
    o = orders(spark, root)
    g = o.groupBy("product", windows.tumble_start("ms", 5000).alias("ws")).agg(
        F.sum("amount").alias("total"), F.count(F.lit(1)).alias("orders")
    )
    return g.select(
        "product", F.timestamp_millis("ws").alias("windowStart"),
        F.timestamp_millis(F.col("ws") + 5000).alias("windowEnd"), "total", "orders",
    )


SQL_TUMBLE_SQL = """
SELECT product,
       window.start AS wStart,
       window.end AS wEnd,
       window.end - INTERVAL 1 MILLISECOND AS wRowtime,
       count(*) AS orders,
       sum(amount) AS amountSum
FROM orders_distinct
GROUP BY product, window(rowtime, '1 hour')
"""


def sql_tumble(spark: SparkSession, root: str) -> DataFrame:
    orders(spark, root).createOrReplaceTempView("orders_distinct")
    return spark.sql(SQL_TUMBLE_SQL)


SQL_HOP_SQL = """
SELECT product, window.start AS wStart, window.end AS wEnd,
       count(*) AS orders, sum(amount) AS amountSum
FROM orders_distinct
GROUP BY product, window(rowtime, '1 day', '1 hour')
"""


def sql_hop(spark: SparkSession, root: str) -> DataFrame:
    orders(spark, root).createOrReplaceTempView("orders_distinct")
    return spark.sql(SQL_HOP_SQL)


def sql_session(spark: SparkSession, root: str, gap_ms: int = 12 * 3_600_000) -> DataFrame:
    o = orders(spark, root)
    s = windows.session_summary(o, "user", "ms", gap_ms, sums=["amount"])
    return s.select(
        "user", F.timestamp_millis("sessionStart").alias("sStart"),
        F.timestamp_millis(F.col("sessionLast") + gap_ms - 1).alias("sRowtime"),
        F.col("events").alias("orders"), F.col("sum_amount").alias("amountSum"),
    )


TUMBLE_SCHEMA = T.StructType(
    [
        T.StructField("product", T.StringType()),
        T.StructField("wStart", T.TimestampType()),
        T.StructField("wEnd", T.TimestampType()),
        T.StructField("wRowtime", T.TimestampType()),
        T.StructField("orders", T.LongType()),
        T.StructField("amountSum", T.LongType()),
    ]
)


def csv_insert(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """INSERT OVERWRITE the hourly totals into a '|'-delimited table and read
    it back with the same schema."""
    path = path or files.run_folder(spark, "csv_insert")
    files.insert_pipe_table(spark, sql_tumble(spark, root), path)
    return files.read_pipe_table(spark, path, TUMBLE_SCHEMA)


def order_text_lines(spark: SparkSession, root: str) -> DataFrame:
    o = read_table(spark, root, "product_orders")

    def text(c):
        return F.coalesce(c.cast("string"), F.lit(""))

    return o.select(
        F.concat_ws(
            ",", text(F.col("user")), text(F.col("product")), text(F.col("amount")),
            text(F.date_format("rowtime", "yyyy-MM-dd HH:mm:ss.SSS")),
        ).alias("line")
    )


def text_sink(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write one text line per order (repeats kept), replacing earlier
    output, and read the folder back."""
    path = path or files.run_folder(spark, "text_sink")
    files.write_text(order_text_lines(spark, root), path, "line")
    return files.read_text(spark, path).select(F.col("value").alias("line"))


def list_store_sink(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Push each order's product onto its user's list (newest first) in a
    key-value store, then read the store back."""
    folder = folder or files.run_folder(spark, "list_store_sink")
    o = orders(spark, root).select("user", "product", "seq")
    external.list_store_sink(o, "user", "product", "seq", lambda: external.FolderListStore(folder))
    back = external.read_list_store(spark, folder)
    return back.select(F.col("key").alias("user"), F.col("values").alias("products"))


def processing_time_tumble(spark: SparkSession, root: str) -> DataFrame:
    m = distinct_messages(read_table(spark, root, "order_messages"))
    g = m.groupBy(windows.tumble_start(F.unix_millis("receivedAt"), 60_000).alias("ws")).agg(
        F.count(F.lit(1)).alias("messages")
    )
    return g.select(F.timestamp_millis("ws").alias("windowStart"),
                    F.timestamp_millis(F.col("ws") + 60_000).alias("windowEnd"), "messages")


def ingest_nested_orders(spark: SparkSession, root: str) -> DataFrame:
    parsed = order_fns.ingest_nested_orders(read_table(spark, root, "order_messages"))
    return order_fns.accepted_orders(parsed)


CSV_SCHEMA = T.StructType(
    [
        T.StructField("transactionId", T.StringType()),
        T.StructField("orderTime", T.TimestampType()),
        T.StructField("orderItemId", T.StringType()),
        T.StructField("price", T.DecimalType(18, 2)),
        T.StructField("linkId", T.StringType()),
        T.StructField("linkPrice", T.DecimalType(18, 2)),
    ]
)


def nested_orders_to_csv(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Accepted orders as '|' lines, written to a text table (replaced on
    each run); returns ``(seq, csvLine)``."""
    path = path or files.run_folder(spark, "nested_orders_to_csv")
    rows = ingest_nested_orders(spark, root)
    lines = rows.select("seq", order_fns.pipe_line().alias("csvLine"))
    files.write_text(lines, path, "csvLine")
    return lines


def order_revenue_hourly(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Hourly revenue of accepted orders, written to ``folder``/hourly; unreadable
    messages are counted in the same pass and written to ``folder``/metrics."""
    folder = folder or files.run_folder(spark, "order_revenue_hourly")
    parsed = order_fns.ingest_nested_orders(read_table(spark, root, "order_messages"))
    obs = Observation("order_messages")
    parsed = parsed.observe(obs, F.sum((~F.col("accepted")).cast("long")).alias("dropped"))
    acc = parsed.where("accepted")
    g = acc.groupBy(windows.tumble_start(F.unix_millis("orderTime"), 3_600_000).alias("ws")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("price").cast("decimal(38,2)").alias("itemRevenue"),
        F.sum("linkPrice").cast("decimal(38,2)").alias("linkRevenue"),
        F.sum(F.col("orderItemId").isNull().cast("long")).alias("withoutItems"),
    )
    g.select(
        F.timestamp_millis("ws").alias("windowStart"), "orders", "itemRevenue", "linkRevenue", "withoutItems"
    ).write.parquet(f"{folder}/hourly")
    spark.createDataFrame([(obs.get["dropped"] or 0,)], "dropped long").write.parquet(f"{folder}/metrics")
    return spark.read.parquet(f"{folder}/hourly")


def keyed_tick_table(spark: SparkSession, root: str) -> DataFrame:
    """A tick grid standing in for keyed timed rows: one key per distinct
    ordering user, one row per second for a minute."""
    users = read_table(spark, root, "product_orders").select("user").distinct().count()
    return tick_grid(spark, users, 1.0, 60, 0)


CASCADED_WINDOW_SQL = """
WITH a AS (
  SELECT key, rowtime,
         count(*) OVER (PARTITION BY key ORDER BY unix_millis(rowtime)
                        RANGE BETWEEN 10000 PRECEDING AND CURRENT ROW) AS cnt
  FROM t1
),
b AS (
  SELECT key,
         CASE WHEN floor(sum(cnt) / count(*)) = 101 THEN 1 ELSE 99 END AS correct,
         window.end - INTERVAL 1 MILLISECOND AS wRowtime
  FROM a
  WHERE rowtime > TIMESTAMP '1970-01-01 00:00:01'
  GROUP BY key, window(rowtime, '10 seconds')
),
c AS (
  SELECT b.wRowtime AS rowtime, b.correct
  FROM t2 JOIN b
    ON t2.key = b.key
   AND t2.rowtime BETWEEN b.wRowtime AND b.wRowtime + INTERVAL 10 SECONDS
)
SELECT window.start AS windowStart, CAST(sum(correct) AS BIGINT) AS correctSum
FROM c
GROUP BY window(rowtime, '20 seconds')
"""


def cascaded_window_query(spark: SparkSession, root: str) -> DataFrame:
    """The four-stage SQL demo on two tick grids in one statement."""
    tick_grid(spark, 10, 100, 60, 0).createOrReplaceTempView("t1")
    tick_grid(spark, 5, 0.2, 60, 5).createOrReplaceTempView("t2")
    return spark.sql(CASCADED_WINDOW_SQL)
