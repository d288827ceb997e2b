"""The fraud detector as two restartable streams.

- The rule stream appends each micro-batch of raw rule messages to a rule
  table (one folder per batch id, rewritten on retry).
- The payment stream parses raw payment messages, drops unreadable ones
  and appends the accepted payments to a history table the same way.

After every batch of either stream, ``refresh`` replays the current rule
table over the payment history with the batch engine and writes a new
complete version of the alerts, rule-export and latency tables.  Each
output version is a pure function of the inputs committed so far, so a
stop and restart at any point neither loses nor repeats an alert, and a
rule that arrives late still applies to the payments it covers.  A rule
change takes effect at a batch boundary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.payments import PAYMENT_COLUMNS, PAYMENT_TYPES, accepted_payments, parse_payment_line
from ..operators.materialize import reuse
from ..rules import engine, log
from ..sinks.keyed_table import read_keyed_table, replace_with
from ..sinks.storage import finished
from .jobs import parquet_folder_stream, run_available

LINE_SCHEMA = T.StructType(
    [T.StructField("msgOffset", T.LongType()), T.StructField("receivedAt", T.TimestampType()),
     T.StructField("line", T.StringType())]
)
RULE_SCHEMA = T.StructType([T.StructField("seq", T.LongType()), T.StructField("line", T.StringType())])
PAYMENT_SCHEMA = T.StructType(
    [T.StructField(c, T.DecimalType(18, 2) if c == "paymentAmount" else
                   (T.StringType() if c == "paymentType" else T.LongType())) for c in PAYMENT_COLUMNS]
    + [T.StructField("msgOffset", T.LongType())]
)


def _has_data(spark: SparkSession, path: str) -> bool:
    return bool(finished(spark, path, "batch="))


def refresh(spark: SparkSession, state: str) -> None:
    """Rebuild alerts, exports and latency from the committed inputs."""
    if not _has_data(spark, f"{state}/rules") or not _has_data(spark, f"{state}/payments"):
        return
    rules = spark.read.schema(RULE_SCHEMA).parquet(f"{state}/rules/batch=*")
    payments = spark.read.schema(PAYMENT_SCHEMA).parquet(f"{state}/payments/batch=*")
    payments = engine.distinct_payments(payments.dropDuplicates(["msgOffset"]).drop("msgOffset"))
    changelog = log.ingest_rule_log(rules)
    versions = log.rule_versions(changelog)
    pieces = reuse(engine.rule_pieces(changelog, versions))
    fanout = engine.payment_copies(payments, pieces)
    lookback = engine.rule_lookback_aggregate(fanout, source=(payments, pieces))
    alerts = engine.rule_alerts(lookback, engine.rule_count_with_reset(fanout))
    full = engine.alerts_with_payloads(alerts, payments, pieces)
    alert_json = F.to_json(F.struct("ruleId", "groupKey", "triggeringValue", *PAYMENT_COLUMNS))
    out = full.select("ruleId", "groupKey", "transactionId", "triggeringValue", alert_json.alias("alertJson"))
    replace_with(spark, f"{state}/alerts", out)
    exports = log.rule_export(changelog, versions)
    replace_with(spark, f"{state}/exports", exports)
    clock = F.unix_millis(F.current_timestamp())
    start = F.col("ingestionTimestamp") - F.pmod("ingestionTimestamp", F.lit(10000))
    latency = fanout.groupBy(start.alias("windowStartMs")).agg(
        F.avg(clock - F.col("ingestionTimestamp")).alias("avgLatencyMs"), F.count(F.lit(1)).alias("copies")
    )
    replace_with(spark, f"{state}/latency", latency)


def _rule_batch(spark: SparkSession, state: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.select("seq", "line").write.mode("overwrite").parquet(f"{state}/rules/batch={batch_id}")
        refresh(spark, state)

    return handle


def _payment_batch(spark: SparkSession, state: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = batch.dropDuplicates(["msgOffset"]).select(
            "msgOffset", parse_payment_line(F.col("line")).alias("p")
        ).select("msgOffset", "p.*")
        accepted = parsed.where("accepted").select(*PAYMENT_COLUMNS, "msgOffset")
        accepted.write.mode("overwrite").parquet(f"{state}/payments/batch={batch_id}")
        refresh(spark, state)

    return handle


def run_rules(spark: SparkSession, rule_folder: str, state: str, max_files: int | None = None) -> None:
    stream = parquet_folder_stream(spark, rule_folder, RULE_SCHEMA, max_files)
    run_available(stream.writeStream.foreachBatch(_rule_batch(spark, state))
                  .option("checkpointLocation", f"{state}/checkpoint-rules"))


def run_payments(spark: SparkSession, line_folder: str, state: str, max_files: int | None = None) -> None:
    stream = parquet_folder_stream(spark, line_folder, LINE_SCHEMA, max_files)
    run_available(stream.writeStream.foreachBatch(_payment_batch(spark, state))
                  .option("checkpointLocation", f"{state}/checkpoint-payments"))


def read_alerts(spark: SparkSession, state: str) -> DataFrame | None:
    return read_keyed_table(spark, f"{state}/alerts")


def read_exports(spark: SparkSession, state: str) -> DataFrame | None:
    return read_keyed_table(spark, f"{state}/exports")


__all__ = ["refresh", "run_rules", "run_payments", "read_alerts", "read_exports", "PAYMENT_TYPES",
           "accepted_payments"]
