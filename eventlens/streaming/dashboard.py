"""The page-view dashboard as a restartable stream.

Per micro-batch (``foreachBatch``):

1. rows already seen in earlier batches are dropped (a repeated ``seq`` is
   one message);
2. each row's watermark is the highest event time of all earlier rows
   (carried over from the previous batch's high-water mark) minus 1 ms; a
   row is not counted in a window whose end - 1 ms + grace is at or below
   it;
3. counted (window, visitor) pairs are appended to a pair table;
4. every window touched by the batch is recomputed from the pair table
   (exact page views and visitors, a null visitor counting once) and
   upserted into the document table keyed by window end, and one JSON
   message per touched window is published to the feed.

All writes go to folders named by batch id and are rewritten on retry, so
a restart neither double-counts nor loses a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import scan, windows
from ..operators.materialize import freeing_shuffles
from ..sinks.keyed_table import merge_into, read_keyed_table
from ..sinks.storage import finished
from .jobs import parquet_folder_stream, run_available

SIZE_MS, SLIDE_MS, GRACE_MS = 5000, 1000, 300_000
#: Parts of a batch, by arrival, in which the highest event time so far is found.
SCAN_PARTS = 64


def _committed(spark: SparkSession, folder: str, upto: int) -> list[str]:
    return [f"{folder}/batch={n}" for n in finished(spark, folder, "batch=") if n < upto]


def _batch(spark: SparkSession, state: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        seen = _committed(spark, f"{state}/rows", batch_id)
        new = batch.dropDuplicates(["seq"]).select("seq", "userId", "ts")
        if seen:
            new = new.join(spark.read.parquet(*seen).select("seq"), "seq", "left_anti")
        new.write.mode("overwrite").parquet(f"{state}/rows/batch={batch_id}")
        # Read back, so that all further steps are planned by the size of the data.
        rows = spark.read.parquet(f"{state}/rows/batch={batch_id}")
        first, last, high = rows.agg(F.min("seq"), F.max("seq"), F.max("ts")).first()
        marks = _committed(spark, f"{state}/highwater", batch_id)
        prior = spark.read.parquet(*marks).agg(F.max("hw")).first()[0] if marks else None
        r = scan.running(rows, "before", "ts", [], ["seq"], "max", ((last or 0) - (first or 0)) // SCAN_PARTS + 1, exclusive=True)
        carried = F.greatest(F.col("before"), F.lit(prior)) if prior is not None else F.col("before")
        r = r.withColumn("wm", carried - 1)
        w = windows.with_sliding_windows(r, "ts", SIZE_MS, SLIDE_MS)
        counted = w.where(~F.coalesce(F.col("windowStart") + SIZE_MS - 1 + GRACE_MS <= F.col("wm"), F.lit(False)))
        with freeing_shuffles(spark):
            counted.select("windowStart", "userId").write.mode("overwrite").parquet(f"{state}/pairs/batch={batch_id}")
        high = max((t for t in (high, prior) if t is not None), default=None)
        spark.range(1).select(F.lit(high).cast("long").alias("hw")).write.mode("overwrite").parquet(f"{state}/highwater/batch={batch_id}")
        pairs = spark.read.parquet(*_committed(spark, f"{state}/pairs", batch_id + 1))
        if seen:
            touched = spark.read.parquet(f"{state}/pairs/batch={batch_id}").select("windowStart").distinct()
            pairs = pairs.join(touched, "windowStart", "left_semi")
        docs = windows.distinct_count_per_window(pairs, ["windowStart"], "userId").select(
            (F.col("windowStart") + SIZE_MS).alias("windowEnd"), "windowStart", "pv", "uv")
        feed = f"{state}/feed/batch={batch_id}"
        message = F.to_json(F.struct("windowStart", "windowEnd", "pv", "uv")).alias("message")
        with freeing_shuffles(spark):
            docs.select("windowEnd", "windowStart", "pv", "uv", message).write.mode("overwrite").parquet(feed)
        merge_into(spark, f"{state}/documents", spark.read.parquet(feed).drop("message"), ["windowEnd"])

    return handle


def run_dashboard(spark: SparkSession, source: str, state: str, schema, max_files: int | None = None) -> None:
    stream = parquet_folder_stream(spark, source, schema, max_files)
    run_available(stream.writeStream.foreachBatch(_batch(spark, state))
                  .option("checkpointLocation", f"{state}/checkpoint"))


def read_documents(spark: SparkSession, state: str) -> DataFrame | None:
    return read_keyed_table(spark, f"{state}/documents")
