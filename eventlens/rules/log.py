"""The rule changelog: parsing rule messages, versions, exports, catalogue.

A rule message is either JSON with the rule's field names or a plain line
``id,(state),(k1&k2),(field),(fn),(op),(limit),(minutes)``.  Each accepted
line carries a ``seq`` on the payments' arrival axis and takes effect for
payments whose ``ingestionTimestamp >= seq``.

The changelog is a control stream: it stays small whatever the payment
volume, so the window functions over it that have no partition key run on
a few dozen rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parsing import bad, json_fields, parse_decimal, parse_int

# Rule states and control commands.
RULE_STATES = ["ACTIVE", "PAUSE", "DELETE", "CONTROL"]
CONTROL_TYPES = ["CLEAR_STATE_ALL", "DELETE_RULES_ALL", "EXPORT_RULES_CURRENT"]
# Aggregate functions a rule may apply.
AGGREGATORS = ["SUM", "AVG", "MIN", "MAX"]
# Limit operators: symbol in plain lines, and the name used everywhere else.
OPERATORS = {
    "=": "EQUAL",
    "!=": "NOT_EQUAL",
    ">": "GREATER",
    ">=": "GREATER_EQUAL",
    "<": "LESS",
    "<=": "LESS_EQUAL",
}
# Names a rule may group by or aggregate: the payment columns and two
# counting pseudo-fields.
RULE_FIELD_NAMES = [
    "transactionId",
    "eventTime",
    "payeeId",
    "beneficiaryId",
    "paymentAmount",
    "paymentType",
    "ingestionTimestamp",
    "COUNT_ALL",
    "COUNT_WITH_RESET",
]
RULE_COLUMNS = [
    "ruleId",
    "ruleState",
    "groupingKeyNames",
    "aggregateFieldName",
    "aggregatorFunctionType",
    "limitOperatorType",
    "limit",
    "windowMinutes",
]
LIMIT = "decimal(38,6)"


def _op_name(symbol: Column) -> Column:
    expr = None
    for sym, name in OPERATORS.items():
        expr = (F.when(symbol == sym, F.lit(name)) if expr is None
                else expr.when(symbol == sym, F.lit(name)))
    return expr


def _parse_rule_line(line: Column) -> Column:
    """Struct of the typed rule fields plus ``ok``."""
    names = RULE_COLUMNS + ["controlType"]
    j = json_fields(line, names, arrays=("groupingKeyNames",))
    parts = F.split(F.translate(line, "()", ""), ",", -1)
    is_json = line.startswith("{")

    def pick(json_val: Column, plain_val: Column) -> Column:
        return F.when(is_json, json_val).otherwise(plain_val)

    id_text = pick(j["ruleId"], F.get(parts, 0))
    state = pick(j["ruleState"], F.upper(F.get(parts, 1)))
    keys = pick(
        j["groupingKeyNames"],
        F.when(F.get(parts, 2) == "", F.array().cast("array<string>")).otherwise(F.split(F.get(parts, 2), "&", -1)),
    )
    field = pick(j["aggregateFieldName"], F.get(parts, 3))
    fn = pick(j["aggregatorFunctionType"], F.upper(F.get(parts, 4)))
    op_text = pick(j["limitOperatorType"], F.get(parts, 5))
    op = pick(op_text, _op_name(F.get(parts, 5)))
    limit_text = pick(j["limit"], F.get(parts, 6))
    minutes_text = pick(j["windowMinutes"], F.get(parts, 7))
    control = pick(j["controlType"], F.lit(None).cast("string"))

    rule_id = parse_int(id_text)
    limit = parse_decimal(limit_text, LIMIT)
    minutes = parse_int(minutes_text)
    shape_ok = F.when(is_json, j["_corrupt"].isNull()).otherwise(F.size(parts) == 8)
    ok = (
        shape_ok
        & state.isin(RULE_STATES)
        & (control.isNull() | control.isin(CONTROL_TYPES))
        & ~bad(id_text, rule_id)
        & (rule_id.isNotNull() | (state == "CONTROL"))
        & (keys.isNull() | F.forall(keys, lambda k: k.isin(RULE_FIELD_NAMES)))
        & (field.isNull() | field.isin(RULE_FIELD_NAMES))
        & (fn.isNull() | fn.isin(AGGREGATORS))
        & (op_text.isNull() | op.isNotNull())
        & (op.isNull() | op.isin(list(OPERATORS.values())))
        & ~bad(limit_text, limit)
        & ~bad(minutes_text, minutes)
    )
    return F.struct(
        F.coalesce(ok, F.lit(False)).alias("ok"),
        rule_id.alias("ruleId"),
        state.alias("ruleState"),
        keys.alias("groupingKeyNames"),
        field.alias("aggregateFieldName"),
        fn.alias("aggregatorFunctionType"),
        op.alias("limitOperatorType"),
        limit.alias("limit"),
        minutes.alias("windowMinutes"),
        control.alias("controlType"),
    )


def ingest_rule_log(rule_log: DataFrame) -> DataFrame:
    """Raw ``(seq, line)`` rule messages -> accepted typed changelog rows."""
    parsed = rule_log.select("seq", _parse_rule_line(F.col("line")).alias("r"))
    return parsed.where("r.ok").select("seq", *[f"r.{c}" for c in RULE_COLUMNS + ["controlType"]])


def rule_versions(changelog: DataFrame) -> DataFrame:
    """Validity intervals ``[validFrom, validTo)`` of each stored rule version.

    ACTIVE and PAUSE rows store a version; it ends at the next row for the
    same id (any state) or at the next DELETE_RULES_ALL, whichever is first.
    """
    by_id = Window.partitionBy("ruleId").orderBy("seq")
    # The changelog is small by nature: an unpartitioned window is fine here.
    after = Window.orderBy("seq").rowsBetween(1, Window.unboundedFollowing)
    marked = changelog.withColumn(
        "nextSame", F.when(F.col("ruleId").isNotNull(), F.lead("seq").over(by_id))
    ).withColumn(
        "nextDeleteAll",
        F.min(F.when(F.col("controlType") == "DELETE_RULES_ALL", F.col("seq"))).over(after),
    )
    return marked.where(F.col("ruleState").isin("ACTIVE", "PAUSE") & F.col("ruleId").isNotNull()).select(
        "ruleId",
        F.col("seq").alias("validFrom"),
        F.least("nextSame", "nextDeleteAll").alias("validTo"),
        "ruleState",
        "groupingKeyNames",
        "aggregateFieldName",
        "aggregatorFunctionType",
        "limitOperatorType",
        "limit",
        "windowMinutes",
    )


def rule_export(changelog: DataFrame, versions: DataFrame) -> DataFrame:
    """One row per rule stored at each EXPORT_RULES_CURRENT command."""
    exports = changelog.where(F.col("controlType") == "EXPORT_RULES_CURRENT").select(
        F.col("seq").alias("exportSeq")
    )
    v = versions
    joined = F.broadcast(exports).join(
        v,
        (v.validFrom < exports.exportSeq)
        & (v.validTo.isNull() | (v.validTo > exports.exportSeq)),
    )
    return joined.select("exportSeq", *RULE_COLUMNS)


def rule_catalog_sync(exports: DataFrame) -> DataFrame:
    """Catalogue built from exports in order, inserting only unknown ids.

    The first export of an id inserts it and later ones never change it, so
    the catalogue is, per id, the export row with the smallest ``exportSeq``.
    """
    first = exports.groupBy("ruleId").agg(
        F.min_by(F.struct(*[c for c in ["exportSeq"] + RULE_COLUMNS[1:]]), F.col("exportSeq")).alias("r")
    )
    return first.select(
        "ruleId",
        F.col("r.exportSeq").alias("firstExportSeq"),
        "r.ruleState",
        "r.aggregateFieldName",
        "r.aggregatorFunctionType",
        "r.limitOperatorType",
        "r.limit",
        "r.windowMinutes",
    )
