"""Operators against short sequential models on random input.

The inputs are made up for the test: few keys (so keys are hot), event
times with ties and disorder against arrival order, and narrow bucket
widths so every two-level scan and bucketed frame really splits.
"""

from __future__ import annotations

import random
import sys
from decimal import ROUND_HALF_UP, Decimal

from eventlens.operators import patterns, statemachine
from eventlens.plans import fraud
from eventlens.rules import log

PAY_SCHEMA = (
    "transactionId long, eventTime long, payeeId long, beneficiaryId long, paymentAmount decimal(18,2), "
    "paymentType string, ingestionTimestamp long"
)

# (seq, line) rule changes: edits (some to another field), a pause, a clear, a delete and re-add.
RULE_LINES = [
    (1000, "1,(active),(payeeId),(paymentAmount),(sum),(>),(30),(1)"),
    (1001, "2,(active),(paymentType),(paymentAmount),(avg),(>=),(10),(2)"),
    (1002, "3,(active),(),(paymentAmount),(min),(<),(3),(1)"),
    (1003, "4,(active),(payeeId&paymentType),(COUNT_ALL),(sum),(>=),(3),(1)"),
    (1004, "5,(active),(payeeId),(paymentAmount),(max),(>),(15),(3)"),
    (1005, "6,(active),(paymentType),(COUNT_WITH_RESET),(sum),(>=),(4),(2)"),
    (400_000, "1,(pause),(payeeId),(paymentAmount),(sum),(>),(30),(1)"),
    (500_000, '{"ruleState":"CONTROL","controlType":"CLEAR_STATE_ALL"}'),
    (600_000, "3,(delete),(),(paymentAmount),(min),(<),(3),(1)"),
    (650_000, "3,(active),(),(paymentAmount),(min),(<),(3),(2)"),
    (300_000, "4,(active),(payeeId&paymentType),(COUNT_WITH_RESET),(sum),(>=),(3),(1)"),
    (350_000, "5,(active),(payeeId),(COUNT_ALL),(sum),(>=),(4),(3)"),
    (380_000, "2,(active),(paymentType),(paymentAmount),(sum),(>=),(25),(2)"),
    (700_000, "2,(active),(paymentType),(paymentAmount),(avg),(>=),(10),(1)"),
]


def _payments(seed: int, n: int = 220):
    rnd = random.Random(seed)
    rows, ing = [], 2000
    for i in range(n):
        ing += rnd.choice([0, 0, 1, 500, 2000, 7000])
        delay = rnd.choice([0, 0, 0, 1, 200, 3000, 90_000])
        et = ing - delay
        amount = None if rnd.random() < 0.05 else Decimal(rnd.randint(-200, 2500)) / 100
        rows.append((i + 1, et, rnd.choice([1, 2]), rnd.choice([7, 8]), amount, rnd.choice(["CSH", "CRD"]), ing))
    rnd.shuffle(rows)
    return rows


def _model(rows):
    """Sequential replay of the rule engine: alerts as (ruleId, txId, value)."""
    cl = sorted(RULE_LINES)
    parsed = []
    for seq, line in cl:
        if line.startswith("{"):
            parsed.append((seq, None, "CONTROL", None))
            continue
        p = line.replace("(", "").replace(")", "").split(",")
        parsed.append((seq, int(p[0]), p[1].upper(), {
            "keys": p[2].split("&") if p[2] else [], "field": p[3], "fn": p[4].upper(), "op": p[5],
            "limit": Decimal(p[6]), "w": int(p[7]) * 60000}))
    stored, hist, alerts = {}, {}, []
    events = sorted(rows, key=lambda r: (r[6], r[0]))
    ci = 0
    for tx, et, payee, ben, amount, ptype, ing in events:
        while ci < len(parsed) and parsed[ci][0] <= ing:
            seq, rid, state, body = parsed[ci]
            ci += 1
            if state == "CONTROL":
                hist = {}
            elif state == "DELETE":
                stored.pop(rid, None)
                hist = {k: v for k, v in hist.items() if k[0] != rid}
            else:
                stored[rid] = (state, body)
        fields = {"payeeId": payee, "beneficiaryId": ben, "paymentType": ptype}
        for rid, (state, body) in stored.items():
            key = (rid, tuple(fields[k] for k in body["keys"]))
            h = hist.setdefault(key, [])
            h.append((et, amount))
            win = [amt if body["field"] == "paymentAmount" else Decimal(1) for t, amt in h if et - body["w"] <= t <= et]
            win = [x for x in win if x is not None]
            if body["field"] == "COUNT_WITH_RESET":
                value = Decimal(len(win))
            elif not win:
                continue
            elif body["fn"] == "SUM":
                value = sum(win)
            elif body["fn"] == "AVG":
                value = (sum(win) / len(win)).quantize(Decimal("0.01"), ROUND_HALF_UP)
            elif body["fn"] == "MIN":
                value = min(win)
            else:
                value = max(win)
            op, lim = body["op"], body["limit"]
            hit = {">": value > lim, ">=": value >= lim, "<": value < lim, "<=": value <= lim}[op]
            if state == "ACTIVE" and hit:
                alerts.append((rid, tx, value))
                if body["field"] == "COUNT_WITH_RESET":
                    hist[key] = []
    return sorted(alerts)


def test_backtest_tries_each_version_alone(spark, scratch, monkeypatch):
    rows = _payments(3)
    spark.createDataFrame(rows, PAY_SCHEMA).write.parquet(f"{scratch}/payments.parquet")
    spark.createDataFrame(RULE_LINES, "seq long, line string").write.parquet(f"{scratch}/rule_log.parquet")
    got = {(r["ruleId"], r["validFrom"]): (r["alerts"], r["payees"], r["amount"])
           for r in fraud.rule_backtest(spark, scratch).collect()}
    want, paid = {}, {r[0]: r for r in rows}
    versions = [(seq, line) for seq, line in RULE_LINES if "(active)" in line or "(pause)" in line]
    for seq, line in versions:
        monkeypatch.setattr(sys.modules[__name__], "RULE_LINES", [(0, line.replace("pause", "active"))])
        hits = [paid[tx] for _, tx, _ in _model(rows)]
        want[int(line[0]), seq] = (len(hits), len({r[2] for r in hits}), sum((r[4] or 0 for r in hits), Decimal(0)))
    assert got == want


def test_state_machine_matches_sequential_walk(spark):
    rnd = random.Random(5)
    letters = "abcdefg"
    evs = [(i, rnd.choice([1, 2, 3]), rnd.choice(letters)) for i in range(400)]
    df = spark.createDataFrame(evs, "msgOffset long, sourceAddress int, eventType string")
    got = sorted(tuple(r) for r in statemachine.state_machine_alerts(df, width=37).collect())
    want, state = [], {}
    for o, k, e in evs:
        s = state.get(k, "Initial")
        nxt = statemachine.TRANSITIONS.get(s, {}).get(e)
        if nxt is None:
            want.append((o, k, s, e))
        else:
            state[k] = "Initial" if nxt == "Terminal" else nxt
    assert got == sorted(want)


def test_pair_match_matches_waiting_lists(spark):
    rnd = random.Random(9)
    acts = [(i + 1, rnd.choice([1, 2]), rnd.choice(["x", "y", "z"]), i * 10) for i in range(300)]
    df = spark.createDataFrame(acts, "seq long, userId long, action string, ts long")
    rules = spark.createDataFrame(
        [(0, "pair", "xy", "x", "y"), (0, "pair", "zz", "z", "z"), (1500, "pair", "xy", "y", "x")],
        "seq long, kind string, name string, first string, second string",
    )
    got = sorted(tuple(r) for r in patterns.pair_match(df, rules, width=64).collect())
    want, waiting = [], {}
    for seq, user, action, ts in acts:
        rule_set = {"xy": ("x", "y") if ts < 1500 else ("y", "x"), "zz": ("z", "z")}
        for name, (first, second) in rule_set.items():
            lst = waiting.setdefault((user, name), [])
            if action == second and lst:
                want += [(user, name, f, seq) for f in lst]
                lst.clear()
            if action == first:
                lst.append(seq)
    assert got == sorted(want)


def test_retained_history_splits_hot_keys(spark, tiny):
    """The job's verdicts equal one window over each whole key, which its plan does without."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from eventlens.plans import fraud

    found = fraud.rule_history_retention(spark, tiny)
    assert "windowspecdefinition(ruleId" not in found._jdf.queryExecution().optimizedPlan().toString()
    arrived = spark.read.parquet(f"{tiny}/payments.parquet").select("transactionId", "ingestionTimestamp").distinct()
    since = Window.partitionBy("ruleId", "groupKey").orderBy("ingestionTimestamp").rangeBetween(0, Window.unboundedFollowing)
    want = F.col("eventTime") < F.max("retainFrom").over(since)
    counts = found.join(arrived, "transactionId").select("expired", want.alias("want")).groupBy("expired", "want").count().collect()
    assert counts and all(r.expired == r.want for r in counts)
