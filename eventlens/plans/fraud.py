"""Rule-engine jobs over the ``payments`` and ``rule_log`` tables.

Every function takes ``(spark, root)``, where ``root`` is the folder holding
the tables, and returns the result DataFrame.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.payments import PAYMENT_COLUMNS
from ..operators import scan
from ..operators.materialize import reuse, stored
from ..rules import engine, log
from ..rules.runs import DAY_MS, RuleRuns
from ..sinks.files import run_folder
from ..sinks.keyed_table import merge_into, read_keyed_table
from ..sources.generators import default_rules
from ..sources.tables import read_table


@dataclass
class Replay:
    changelog: DataFrame
    versions: DataFrame
    pieces: DataFrame
    payments: DataFrame
    fanout: DataFrame


def replay(spark: SparkSession, root: str) -> Replay:
    """Rule changelog, versions, pieces, distinct payments and their fan-out."""
    changelog = log.ingest_rule_log(read_table(spark, root, "rule_log"))
    versions = log.rule_versions(changelog)
    pieces = reuse(engine.rule_pieces(changelog, versions))
    payments = engine.distinct_payments(read_table(spark, root, "payments"))
    return Replay(changelog, versions, pieces, payments, engine.payment_copies(payments, pieces))


def _alerts(r: Replay) -> DataFrame:
    resets = stored(engine.rule_count_with_reset(r.fanout))  # its shuffle is gone before the next begins
    lookback = engine.rule_lookback_aggregate(r.fanout, source=(r.payments, r.pieces))
    return engine.rule_alerts(lookback, resets)


def ingest_rule_log(spark: SparkSession, root: str) -> DataFrame:
    return log.ingest_rule_log(read_table(spark, root, "rule_log"))


def rule_versions(spark: SparkSession, root: str) -> DataFrame:
    return log.rule_versions(ingest_rule_log(spark, root))


def rule_export(spark: SparkSession, root: str) -> DataFrame:
    changelog = ingest_rule_log(spark, root)
    return log.rule_export(changelog, log.rule_versions(changelog))


def rule_catalog_sync(spark: SparkSession, root: str) -> DataFrame:
    return log.rule_catalog_sync(rule_export(spark, root))


def inline_table(spark: SparkSession, root: str) -> DataFrame:
    return default_rules(spark)


def dynamic_key_fanout(spark: SparkSession, root: str) -> DataFrame:
    return replay(spark, root).fanout.select("transactionId", "ruleId", "groupKey", "ruleState")


def rule_lookback_aggregate(spark: SparkSession, root: str) -> DataFrame:
    r = replay(spark, root)
    return engine.rule_lookback_aggregate(r.fanout, source=(r.payments, r.pieces)).select(
        "transactionId", "ruleId", "groupKey", "aggValue"
    )


def rule_count_with_reset(spark: SparkSession, root: str) -> DataFrame:
    return engine.rule_count_with_reset(replay(spark, root).fanout).select(
        "ruleId", "groupKey", "transactionId", "eventTime", "triggeringValue"
    )


def rule_alerts(spark: SparkSession, root: str) -> DataFrame:
    return _alerts(replay(spark, root))


def rule_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How often each rule version would have alerted, for how many payees and
    on how much money, had it been active over the whole payment history."""
    versions = rule_versions(spark, root)
    # A number per version stands in for the rule id, so that versions of one rule stay apart.
    numbered = reuse(versions.withColumn("no", F.row_number().over(Window.orderBy("ruleId", "validFrom"))))
    trials = numbered.withColumns({
        "ruleId": F.col("no"), "ruleState": F.lit("ACTIVE"), "pieceFrom": F.lit(-(2**63)),
        "pieceTo": F.lit(None).cast("long"), "histStart": F.lit(0).cast("long"),
        "fields": F.array_compact(F.array("aggregateFieldName")),
    }).drop("no")
    payments = engine.distinct_payments(read_table(spark, root, "payments"))
    fanout = engine.payment_copies(payments, trials)
    alerts = engine.rule_alerts(
        engine.rule_lookback_aggregate(fanout, source=(payments, trials)), engine.rule_count_with_reset(fanout)
    ).select(F.col("ruleId").alias("no"), "transactionId")
    paid = payments.select("transactionId", "payeeId", "paymentAmount")
    totals = alerts.join(paid, "transactionId").groupBy("no").agg(
        F.count(F.lit(1)).alias("alerts"), F.count_distinct("payeeId").alias("payees"),
        F.sum("paymentAmount").alias("amount"),
    )
    return numbered.join(totals, "no", "left").select(
        "ruleId", "validFrom", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("alerts", "payees")],
        F.coalesce("amount", F.lit(0)).cast("decimal(38,2)").alias("amount"),
    )


def daily_rule_run(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Evaluate the rules day by day of ingestion, each run with only its own
    day's payments and the state that the run before saved."""
    payments, lines = read_table(spark, root, "payments"), read_table(spark, root, "rule_log")
    runs = RuleRuns(spark, folder or run_folder(spark, "daily_rule_run"))
    day = F.floor(F.col("ingestionTimestamp") / DAY_MS)
    seen = None
    for (number,) in payments.select(day).distinct().sort(day).collect():  # one row a day
        start, end = number * DAY_MS, (number + 1) * DAY_MS
        fresh = F.lit(True) if seen is None else F.col("seq") >= seen
        arrived = (F.col("ingestionTimestamp") >= start) & (F.col("ingestionTimestamp") < end)
        runs.run_day(number, payments.where(arrived), lines.where((F.col("seq") < end) & fresh))
        seen = end
    found = runs.summary()
    return spark.createDataFrame([], "day date, ruleId int, copies long, alerts long") if found is None else found


def export_alerts_json(spark: SparkSession, root: str) -> DataFrame:
    """Alerts as JSON messages with the rule version and the payment."""
    r = replay(spark, root)
    full = engine.alerts_with_payloads(_alerts(r), r.payments, r.pieces)
    rule = F.struct(
        "ruleId",
        "ruleState",
        "groupingKeyNames",
        "aggregateFieldName",
        "aggregatorFunctionType",
        "limitOperatorType",
        "limit",
        "windowMinutes",
    )
    message = F.to_json(
        F.struct(
            "ruleId",
            F.col("groupKey").alias("key"),
            "triggeringValue",
            rule.alias("violatedRule"),
            F.struct(*PAYMENT_COLUMNS).alias("triggeringEvent"),
        )
    )
    return full.select("ruleId", "transactionId", message.alias("message"))


def payee_daily_risk(spark: SparkSession, root: str) -> DataFrame:
    """Per payee and UTC day: payments, amount and the alerts they raised."""
    r = replay(spark, root)
    alerts = _alerts(r).groupBy("transactionId").agg(F.count(F.lit(1)).alias("alerts"))
    day = F.to_date(F.timestamp_millis("eventTime"))
    joined = r.payments.join(alerts, "transactionId", "left")
    return joined.groupBy("payeeId", day.alias("day")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("paymentAmount").cast("decimal(38,2)").alias("amount"),
        F.coalesce(F.sum("alerts"), F.lit(0)).cast("long").alias("alerts"),
        F.count("alerts").alias("alertedPayments"),
    )


def rule_activity_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per minute of ingestion: alerts per second and rules stored at the end."""
    r = replay(spark, root)
    alerts = stored(_alerts(r)).join(r.payments.select("transactionId", "ingestionTimestamp"), "transactionId")
    start = F.col("ingestionTimestamp") - F.pmod("ingestionTimestamp", F.lit(60000))
    per_min = alerts.groupBy(start.alias("ws")).agg(F.count(F.lit(1)).alias("alerts"))
    versions = engine.small_table(r.versions.select("validFrom", "validTo"))
    end = F.col("ws") + 60000
    counted = (
        per_min.join(
            versions,
            (versions["validFrom"] <= end) & (versions["validTo"].isNull() | (versions["validTo"] > end)),
            "left",
        )
        .groupBy("ws", "alerts")
        .agg(F.count("validFrom").alias("storedRules"))
    )
    return counted.select(
        F.timestamp_millis("ws").alias("windowStart"),
        "alerts",
        (F.col("alerts") / 60.0).alias("alertsPerSecond"),
        "storedRules",
    )


def evaluated_at(rows: DataFrame, runs: DataFrame, arrival: str = "ingestionTimestamp", slice_ms: int = 60_000) -> DataFrame:
    """``rows`` with ``evaluatedAt``: when the first run that had read up to
    their ``arrival`` took place.  Rows that no run has reached are left out.

    ``runs`` (runAt, readUpTo) has one row a run, far fewer than ``rows``.  Runs
    that start again from an earlier point evaluate nothing new until they pass
    where the job had been.
    """
    in_order = Window.orderBy("runAt")
    reached = F.max("readUpTo").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    steps = runs.withColumn("after", reached).where(F.col("after").isNull() | (F.col("readUpTo") > F.col("after")))
    first = steps.where("after is null").select("runAt", "readUpTo").first()
    if first is None:
        return rows.withColumn("evaluatedAt", F.lit(None).cast("long")).limit(0)
    # Each step covers slices of time, so that rows meet only the few steps of their slice.
    slices = F.sequence(F.floor(F.col("after") / slice_ms), F.floor(F.col("readUpTo") / slice_ms))
    steps = steps.where("after is not null").select("runAt", "readUpTo", "after", F.explode(slices).alias("slice"))
    at = F.col(arrival)
    early = rows.where(at <= first["readUpTo"]).withColumn("evaluatedAt", F.lit(first["runAt"]))
    inside = (F.floor(at / slice_ms) == F.col("slice")) & (at > F.col("after")) & (at <= F.col("readUpTo"))
    later = rows.where(at > first["readUpTo"]).join(steps, inside)
    return early.unionByName(later.select(*rows.columns, F.col("runAt").alias("evaluatedAt")))


def alert_latency_average(spark: SparkSession, root: str) -> DataFrame:
    """Mean time from ingestion to evaluation per 10 seconds of ingestion, over
    every payment-rule copy that a run of the job has evaluated."""
    copies = replay(spark, root).fanout.groupBy("ingestionTimestamp").agg(F.count("*").alias("copies"))
    timed = evaluated_at(copies, read_table(spark, root, "evaluation_runs"))
    start = F.col("ingestionTimestamp") - F.pmod("ingestionTimestamp", F.lit(10000))
    waited = (F.col("evaluatedAt") - F.col("ingestionTimestamp")) * F.col("copies")
    return timed.groupBy(start.alias("ws")).agg(F.sum("copies").alias("copies"), F.sum(waited).alias("waited")).select(
        F.timestamp_millis("ws").alias("windowStart"), "copies", (F.col("waited") / F.col("copies")).alias("avgLatencyMs")
    )


def rule_history_retention(spark: SparkSession, root: str) -> DataFrame:
    """History kept per (rule, key) under the clean-up timer.

    A clean-up runs at each payment's event time floored to the second and
    drops history rows older than the widest window among the rules stored
    when the payment arrived.  Output per fan-out copy: its clean-up time,
    that widest window, the cut-off it applies, and whether the copy is
    already dropped by a clean-up of its (rule, key) since it arrived.
    """
    r = replay(spark, root)
    f = r.fanout.select("ruleId", "groupKey", "transactionId", "eventTime", "ingestionTimestamp")
    # The widest window changes only where a piece begins or ends.
    pieces = r.pieces.select("pieceFrom", "pieceTo", "windowMinutes")
    edges = pieces.select(F.explode(F.array("pieceFrom", "pieceTo")).alias("since")).where("since is not null").distinct()
    stored = (F.col("since") >= F.col("pieceFrom")) & (F.col("pieceTo").isNull() | (F.col("since") < F.col("pieceTo")))
    widest = edges.withColumn("until", F.lead("since").over(Window.orderBy("since"))).join(pieces, stored)
    widest = engine.small_table(reuse(widest.groupBy("since", "until").agg(F.max("windowMinutes").alias("widestMinutes"))))
    ing = F.col("ingestionTimestamp")
    cleanup = F.col("eventTime") - F.pmod("eventTime", F.lit(1000))
    g = f.join(widest, (ing >= F.col("since")) & (F.col("until").isNull() | (ing < F.col("until")))).withColumn("cleanupTime", cleanup).withColumn(
        "retainFrom", F.col("cleanupTime") - F.col("widestMinutes").cast("long") * 60000
    )
    g = scan.largest_from_here(g, "lastRetainFrom", "retainFrom", ["ruleId", "groupKey"], "ingestionTimestamp", 3_600_000)
    return g.select(
        "ruleId", "groupKey", "transactionId", "eventTime", "cleanupTime", "widestMinutes", "retainFrom",
        (F.col("eventTime") < F.col("lastRetainFrom")).alias("expired"),
    )


ALERT_KEY = ["ruleId", "transactionId"]


def alerts_merge_upsert(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Merge the alerts of several replay runs into one keyed alerts table.

    Runs cover growing prefixes of the arrival order (each run sees the
    whole history before its payments, so its alerts are final), one of
    them twice; every run's alerts are upserted by (ruleId, transactionId).
    The table then holds each alert exactly once.
    """
    folder = folder or run_folder(spark, "alerts_merge_upsert")
    r = replay(spark, root)
    cut = r.payments.approxQuantile("ingestionTimestamp", [0.5], 0.01)[0]
    for cut in [cut, cut, None]:
        part = r.payments if cut is None else r.payments.where(F.col("ingestionTimestamp") < cut)
        run = _alerts(replace(r, payments=part, fanout=engine.payment_copies(part, r.pieces))).select(
            "ruleId", "transactionId", "groupKey", "eventTime", "triggeringValue"
        )
        merge_into(spark, folder, run, ALERT_KEY)
    return read_keyed_table(spark, folder)
