"""Reference SQL (DuckDB dialect) for the rule-engine queries.

These state each result directly and by brute force, over the raw
``rule_log`` and ``payments`` tables registered as views, and serve as
independent checks of the Spark plans: history membership is written as
"no delete gap and no clear between the two arrivals" instead of the
piece table the Spark plan derives.
"""

RULE_LOG_CTE = r"""
src AS (
  SELECT seq, starts_with(line, '{') AS is_json,
         CASE WHEN starts_with(line, '{') AND json_valid(line) THEN line END AS line,
         string_split(replace(replace(line, '(', ''), ')', ''), ',') AS p
  FROM rule_log
),
txt AS (
  SELECT seq, is_json,
    CASE WHEN is_json THEN line IS NOT NULL ELSE len(p) = 8 END AS shape_ok,
    CASE WHEN is_json THEN json_extract_string(line, '$.ruleId') ELSE p[1] END AS id_t,
    CASE WHEN is_json THEN json_extract_string(line, '$.ruleState') ELSE upper(p[2]) END AS state,
    CASE WHEN is_json THEN
           CASE WHEN json_type(line, '$.groupingKeyNames') = 'ARRAY'
                THEN json_extract_string(line, '$.groupingKeyNames[*]') END
         WHEN p[3] = '' THEN []::VARCHAR[]
         ELSE string_split(p[3], '&') END AS keys,
    CASE WHEN is_json THEN json_extract_string(line, '$.aggregateFieldName') ELSE p[4] END AS field,
    CASE WHEN is_json THEN json_extract_string(line, '$.aggregatorFunctionType') ELSE upper(p[5]) END AS fn,
    CASE WHEN is_json THEN json_extract_string(line, '$.limitOperatorType')
         ELSE CASE p[6] WHEN '=' THEN 'EQUAL' WHEN '!=' THEN 'NOT_EQUAL' WHEN '>' THEN 'GREATER'
                        WHEN '>=' THEN 'GREATER_EQUAL' WHEN '<' THEN 'LESS' WHEN '<=' THEN 'LESS_EQUAL'
                        ELSE '?' END END AS op,
    CASE WHEN is_json THEN json_extract_string(line, '$.limit') ELSE p[7] END AS limit_t,
    CASE WHEN is_json THEN json_extract_string(line, '$.windowMinutes') ELSE p[8] END AS min_t,
    CASE WHEN is_json THEN json_extract_string(line, '$.controlType') END AS control
  FROM src
),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(id_t, '[+-]?[0-9]+') THEN TRY_CAST(id_t AS INTEGER) END AS rid,
    CASE WHEN regexp_full_match(limit_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(limit_t AS DECIMAL(38,6)) END AS lim,
    CASE WHEN regexp_full_match(min_t, '[+-]?[0-9]+') THEN TRY_CAST(min_t AS INTEGER) END AS mins
  FROM txt
),
changelog AS (
  SELECT seq, rid AS ruleId, state AS ruleState, keys AS groupingKeyNames,
         field AS aggregateFieldName, fn AS aggregatorFunctionType, op AS limitOperatorType,
         lim AS "limit", mins AS windowMinutes, control AS controlType
  FROM typed
  WHERE shape_ok
    AND state IN ('ACTIVE', 'PAUSE', 'DELETE', 'CONTROL')
    AND (control IS NULL OR control IN ('CLEAR_STATE_ALL', 'DELETE_RULES_ALL', 'EXPORT_RULES_CURRENT'))
    AND NOT (id_t IS NOT NULL AND rid IS NULL)
    AND (rid IS NOT NULL OR state = 'CONTROL')
    AND (keys IS NULL OR list_bool_and(list_transform(keys, lambda k: k IN
         ('transactionId','eventTime','payeeId','beneficiaryId','paymentAmount','paymentType',
          'ingestionTimestamp','COUNT_ALL','COUNT_WITH_RESET'))) IS NOT FALSE)
    AND (field IS NULL OR field IN ('transactionId','eventTime','payeeId','beneficiaryId',
         'paymentAmount','paymentType','ingestionTimestamp','COUNT_ALL','COUNT_WITH_RESET'))
    AND (fn IS NULL OR fn IN ('SUM', 'AVG', 'MIN', 'MAX'))
    AND (op IS NULL OR op IN ('EQUAL','NOT_EQUAL','GREATER','GREATER_EQUAL','LESS','LESS_EQUAL'))
    AND NOT (limit_t IS NOT NULL AND lim IS NULL)
    AND NOT (min_t IS NOT NULL AND mins IS NULL)
)"""

VERSIONS_CTE = RULE_LOG_CTE + r""",
versions AS (
  SELECT c.ruleId, c.seq AS validFrom,
    CASE WHEN n.nxt IS NULL THEN d.nd WHEN d.nd IS NULL THEN n.nxt ELSE least(n.nxt, d.nd) END AS validTo,
    c.ruleState, c.groupingKeyNames, c.aggregateFieldName, c.aggregatorFunctionType,
    c.limitOperatorType, c."limit", c.windowMinutes
  FROM changelog c
  LEFT JOIN LATERAL (SELECT min(x.seq) AS nxt FROM changelog x
                     WHERE x.ruleId = c.ruleId AND x.seq > c.seq) n ON true
  LEFT JOIN LATERAL (SELECT min(x.seq) AS nd FROM changelog x
                     WHERE x.controlType = 'DELETE_RULES_ALL' AND x.seq > c.seq) d ON true
  WHERE c.ruleState IN ('ACTIVE', 'PAUSE') AND c.ruleId IS NOT NULL
)"""

INGEST_RULE_LOG_SQL = "WITH " + RULE_LOG_CTE + " SELECT * FROM changelog"

RULE_VERSIONS_SQL = "WITH " + VERSIONS_CTE + " SELECT * FROM versions"

RULE_EXPORT_SQL = "WITH " + VERSIONS_CTE + r"""
SELECT e.seq AS exportSeq, v.ruleId, v.ruleState, v.groupingKeyNames, v.aggregateFieldName,
       v.aggregatorFunctionType, v.limitOperatorType, v."limit", v.windowMinutes
FROM changelog e JOIN versions v
  ON v.validFrom < e.seq AND (v.validTo IS NULL OR v.validTo > e.seq)
WHERE e.controlType = 'EXPORT_RULES_CURRENT'"""

RULE_CATALOG_SYNC_SQL = "WITH " + VERSIONS_CTE + r""",
exports AS (
  SELECT e.seq AS exportSeq, v.*
  FROM changelog e JOIN versions v
    ON v.validFrom < e.seq AND (v.validTo IS NULL OR v.validTo > e.seq)
  WHERE e.controlType = 'EXPORT_RULES_CURRENT'
)
SELECT ruleId, exportSeq AS firstExportSeq, ruleState, aggregateFieldName,
       aggregatorFunctionType, limitOperatorType, "limit", windowMinutes
FROM exports
QUALIFY row_number() OVER (PARTITION BY ruleId ORDER BY exportSeq) = 1"""

FANOUT_CTE = VERSIONS_CTE + r""",
pay AS (SELECT DISTINCT * FROM payments),
fan AS (
  SELECT p.*, v.ruleId, v.validFrom, v.ruleState, v.aggregateFieldName, v.aggregatorFunctionType,
         v.limitOperatorType, v."limit", v.windowMinutes,
         '{' || coalesce(array_to_string(list_transform(coalesce(v.groupingKeyNames, []::VARCHAR[]),
              lambda n: n || '=' || coalesce(CASE n
                 WHEN 'transactionId' THEN CAST(p.transactionId AS VARCHAR)
                 WHEN 'eventTime' THEN CAST(p.eventTime AS VARCHAR)
                 WHEN 'payeeId' THEN CAST(p.payeeId AS VARCHAR)
                 WHEN 'beneficiaryId' THEN CAST(p.beneficiaryId AS VARCHAR)
                 WHEN 'ingestionTimestamp' THEN CAST(p.ingestionTimestamp AS VARCHAR)
                 WHEN 'paymentAmount' THEN CAST(p.paymentAmount AS VARCHAR)
                 WHEN 'paymentType' THEN p.paymentType END, 'null')), ';'), '') || '}' AS groupKey
  FROM pay p JOIN versions v
    ON p.ingestionTimestamp >= v.validFrom AND (v.validTo IS NULL OR p.ingestionTimestamp < v.validTo)
),
ends AS (
  SELECT v.ruleId, v.validTo AS endSeq FROM versions v
  WHERE v.validTo IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM versions w WHERE w.ruleId = v.ruleId AND w.validFrom = v.validTo)
),
clears AS (SELECT seq FROM changelog WHERE controlType = 'CLEAR_STATE_ALL')"""

DYNAMIC_KEY_FANOUT_SQL = "WITH " + FANOUT_CTE + r"""
SELECT transactionId, ruleId, groupKey, ruleState FROM fan"""

ALERT_LATENCY_AVERAGE_SQL = "WITH " + FANOUT_CTE + r""",
reached AS (SELECT runAt, max(readUpTo) OVER (ORDER BY runAt) AS upTo FROM evaluation_runs),
evaluated AS (
  SELECT f.ingestionTimestamp AS ing, r.runAt
  FROM fan f ASOF JOIN (SELECT upTo, min(runAt) AS runAt FROM reached GROUP BY upTo) r ON f.ingestionTimestamp <= r.upTo
)
SELECT make_timestamp((ing // 10000) * 10000000) AS windowStart, count(*) AS copies, avg(runAt - ing) AS avgLatencyMs
FROM evaluated GROUP BY ALL"""

# History is read through the field of the version that looks back on it.
LOOKBACK_CTE = FANOUT_CTE + r""",
seen AS (
  SELECT c.transactionId, c.ruleId, c.groupKey,
         CASE WHEN c.aggregateFieldName = 'paymentAmount' THEN CAST(r.paymentAmount AS DECIMAL(38,2))
              WHEN c.aggregateFieldName = 'COUNT_ALL' THEN 1::DECIMAL(38,2)
              WHEN c.aggregateFieldName = 'transactionId' THEN CAST(r.transactionId AS DECIMAL(38,2))
              WHEN c.aggregateFieldName = 'eventTime' THEN CAST(r.eventTime AS DECIMAL(38,2))
              WHEN c.aggregateFieldName = 'payeeId' THEN CAST(r.payeeId AS DECIMAL(38,2))
              WHEN c.aggregateFieldName = 'beneficiaryId' THEN CAST(r.beneficiaryId AS DECIMAL(38,2))
              WHEN c.aggregateFieldName = 'ingestionTimestamp' THEN CAST(r.ingestionTimestamp AS DECIMAL(38,2))
         END AS v
  FROM fan c JOIN fan r
    ON r.ruleId = c.ruleId AND r.groupKey = c.groupKey
   AND r.eventTime BETWEEN c.eventTime - CAST(c.windowMinutes AS BIGINT) * 60000 AND c.eventTime
   AND (r.ingestionTimestamp < c.ingestionTimestamp
        OR (r.ingestionTimestamp = c.ingestionTimestamp AND r.transactionId <= c.transactionId))
  WHERE (c.aggregateFieldName IS NULL OR c.aggregateFieldName <> 'COUNT_WITH_RESET')
    AND NOT EXISTS (SELECT 1 FROM ends e WHERE e.ruleId = c.ruleId
                    AND e.endSeq > r.ingestionTimestamp AND e.endSeq <= c.ingestionTimestamp)
    AND NOT EXISTS (SELECT 1 FROM clears k
                    WHERE k.seq > r.ingestionTimestamp AND k.seq <= c.ingestionTimestamp)
),
hist AS (
  SELECT transactionId, ruleId, groupKey, count(v) AS n, sum(v) AS s, min(v) AS mn, max(v) AS mx,
         sum(CAST(v * 100 AS HUGEINT)) AS cents
  FROM seen GROUP BY ALL
),
lookback AS (
  SELECT c.transactionId, c.ruleId, c.groupKey, c.eventTime, c.ruleState, c.limitOperatorType, c."limit",
    CAST(CASE WHEN coalesce(h.n, 0) = 0 THEN NULL
         WHEN c.aggregatorFunctionType = 'SUM' THEN h.s
         WHEN c.aggregatorFunctionType = 'MIN' THEN h.mn
         WHEN c.aggregatorFunctionType = 'MAX' THEN h.mx
         WHEN c.aggregatorFunctionType = 'AVG' THEN
           CAST(CASE WHEN h.cents >= 0 THEN (2 * h.cents + h.n) // (2 * h.n)
                     ELSE -((2 * (-h.cents) + h.n) // (2 * h.n)) END AS DECIMAL(38,2)) / 100
    END AS DECIMAL(38,2)) AS aggValue
  FROM fan c LEFT JOIN hist h USING (transactionId, ruleId)
  WHERE c.aggregateFieldName IS NULL OR c.aggregateFieldName <> 'COUNT_WITH_RESET'
)"""

RULE_LOOKBACK_AGGREGATE_SQL = "WITH " + LOOKBACK_CTE + r"""
SELECT transactionId, ruleId, groupKey, aggValue FROM lookback"""

LOOKBACK_ALERTS_SQL = "WITH " + LOOKBACK_CTE + r"""
SELECT ruleId, groupKey, transactionId, eventTime, aggValue AS triggeringValue,
       limitOperatorType, "limit"
FROM lookback
WHERE ruleState = 'ACTIVE' AND aggValue IS NOT NULL AND CASE limitOperatorType
  WHEN 'EQUAL' THEN aggValue = "limit" WHEN 'NOT_EQUAL' THEN aggValue <> "limit"
  WHEN 'GREATER' THEN aggValue > "limit" WHEN 'GREATER_EQUAL' THEN aggValue >= "limit"
  WHEN 'LESS' THEN aggValue < "limit" WHEN 'LESS_EQUAL' THEN aggValue <= "limit" END"""

INLINE_TABLE_SQL = r"""
SELECT * FROM (VALUES
  (1, 'ACTIVE', ['payeeId', 'beneficiaryId'], 'paymentAmount', 'SUM', 'GREATER', 20000000::DECIMAL(38,6), 43200),
  (2, 'PAUSE', ['paymentType'], 'COUNT_ALL', 'SUM', 'LESS', 300::DECIMAL(38,6), 1440),
  (3, 'ACTIVE', ['beneficiaryId'], 'paymentAmount', 'SUM', 'GREATER_EQUAL', 10000000::DECIMAL(38,6), 1440),
  (4, 'ACTIVE', ['paymentType'], 'COUNT_WITH_RESET', 'SUM', 'GREATER_EQUAL', 100::DECIMAL(38,6), 1440)
) t(ruleId, ruleState, groupingKeyNames, aggregateFieldName, aggregatorFunctionType, limitOperatorType, "limit",
    windowMinutes)"""
