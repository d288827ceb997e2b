"""Per-key action patterns matched against rules that change over time.

Both operators are expressed as prefix scans, not as per-key state
machines: a consecutive pattern needs only the previous action, and a pair
rule pairs every waiting ``first`` row with the next row that is a
``second`` (everything waiting is cleared at that row), so each opener's
partner is the next closer after it, found by a backwards running minimum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from . import scan


def rule_intervals(rules: DataFrame, kind: str, by_name: bool) -> DataFrame:
    """Validity ``[validFrom, validTo)`` of each rule row of ``kind``.

    Patterns: only the latest row is in force.  Pairs: the latest row per
    name.  The rule table is a small control table.
    """
    r = rules.where(F.col("kind") == kind).dropDuplicates(["kind", "name", "seq"])
    part = [F.col("name")] if by_name else []
    w = Window.partitionBy(*part).orderBy("seq", "name")
    r = r.withColumn("validTo", F.lead("seq").over(w))
    r = r.where(F.col("validTo").isNull() | (F.col("validTo") != F.col("seq")))
    return r.select("name", "first", "second", F.col("seq").alias("validFrom"), "validTo")


def consecutive_pattern(actions: DataFrame, rules: DataFrame, key: str = "userId",
                        time_ms: str = "ts", width: int = scan.SEQ_BUCKET) -> DataFrame:
    """Rows whose previous action (same key, arrival order) and own action
    equal the pattern in force at the row's time."""
    prev = scan.previous(actions, "previousAction", "action", [key], ["seq"], width)
    pats = F.broadcast(rule_intervals(rules, "pattern", by_name=False))
    cond = (
        (prev["previousAction"] == pats["first"])
        & (prev["action"] == pats["second"])
        & (pats["validFrom"] <= prev[time_ms])
        & (pats["validTo"].isNull() | (prev[time_ms] < pats["validTo"]))
    )
    return prev.join(pats, cond).select(
        "seq", key, F.col("name").alias("patternName"), "previousAction", "action"
    )


def pair_steps(actions: DataFrame, rules: DataFrame, key: str = "userId", time_ms: str = "ts") -> DataFrame:
    """The actions that open or close a pair, once for each rule in force in
    which they do.  Rules and actions meet on the action, so others drop out."""
    pairs = rule_intervals(rules, "pair", by_name=True)
    pairs = F.broadcast(pairs.withColumn("step", F.explode(F.array_distinct(F.array("first", "second")))))
    cond = (
        (actions["action"] == pairs["step"])
        & (pairs["validFrom"] <= actions[time_ms])
        & (pairs["validTo"].isNull() | (actions[time_ms] < pairs["validTo"]))
    )
    return actions.join(pairs, cond).select(
        key, "seq", F.col("name").alias("ruleName"),
        (F.col("step") == F.col("first")).alias("opens"),
        (F.col("step") == F.col("second")).alias("closes"),
    )


def pair_match(actions: DataFrame, rules: DataFrame, key: str = "userId", time_ms: str = "ts",
               width: int = scan.SEQ_BUCKET) -> DataFrame:
    """Pairs ``(first row, closing row)`` per key and pair rule."""
    tagged = pair_steps(actions, rules, key, time_ms).withColumn("__neg", -F.col("seq"))
    nxt = scan.running(
        tagged, "secondSeq", F.when(F.col("closes"), F.col("seq")), [key, "ruleName"], ["__neg"],
        "min", width, exclusive=True,
    )
    return nxt.where(F.col("opens") & F.col("secondSeq").isNotNull()).select(
        key, "ruleName", F.col("seq").alias("firstSeq"), "secondSeq"
    )
