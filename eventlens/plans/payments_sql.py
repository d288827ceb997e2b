"""Reference SQL (DuckDB) for the payment jobs in :mod:`.payments`."""

_P = "p AS (SELECT DISTINCT * FROM payments)"

PROJECT_SQL = """
SELECT transactionId, payeeId, CAST(trunc(paymentAmount * 100) AS BIGINT) AS amountCents,
       paymentType = 'CSH' AS isCash, ingestionTimestamp - eventTime AS delayMs, 'payments' AS source
FROM payments"""

FILTER_ROWS_SQL = """
SELECT * FROM payments
WHERE transactionId % 2 = 0 AND eventTime > epoch_ms(TIMESTAMP '2026-05-15 00:00:00')"""

SPLIT_SELECT_SQL = """
WITH t AS (
  SELECT transactionId, paymentAmount,
         list_filter([CASE WHEN transactionId % 2 = 0 THEN 'even' ELSE 'odd' END,
                      CASE WHEN paymentAmount >= 1000 THEN 'large' END], lambda x: x IS NOT NULL) AS tags
  FROM payments)
SELECT * FROM t WHERE list_contains(tags, 'even') OR list_contains(tags, 'large')"""

CUSTOM_PARTITION_SQL = """
SELECT transactionId, payeeId, CAST(((payeeId % 2) + 2) % 2 AS INTEGER) AS partitionId FROM payments"""

_LINES = r"""
l AS (SELECT DISTINCT * FROM payment_lines),
k AS (
  SELECT msgOffset, line, starts_with(line, '{') AS is_json,
         CASE WHEN starts_with(line, '{') AND json_valid(line) THEN line END AS j,
         string_split(regexp_replace(line, ',+$', ''), ',') AS p
  FROM l
),
v AS (
  SELECT msgOffset, is_json, j IS NOT NULL AS json_ok, len(p) = 7 AS csv_shape,
    CASE WHEN is_json THEN json_extract_string(j, '$.transactionId') ELSE p[1] END AS tx_t,
    CASE WHEN is_json THEN json_extract_string(j, '$.eventTime') END AS et_t,
    CASE WHEN NOT is_json THEN p[2] END AS et_csv,
    CASE WHEN is_json THEN json_extract_string(j, '$.payeeId') ELSE p[3] END AS payee_t,
    CASE WHEN is_json THEN json_extract_string(j, '$.beneficiaryId') ELSE p[4] END AS ben_t,
    CASE WHEN is_json THEN json_extract_string(j, '$.paymentAmount') ELSE p[6] END AS amount_t,
    CASE WHEN is_json THEN json_extract_string(j, '$.paymentType') ELSE p[5] END AS type_t,
    CASE WHEN is_json THEN json_extract_string(j, '$.ingestionTimestamp') ELSE p[7] END AS ing_t
  FROM k
),
t AS (
  SELECT *,
    CASE WHEN regexp_full_match(tx_t, '[+-]?[0-9]+') THEN TRY_CAST(tx_t AS BIGINT) END AS tx,
    CASE WHEN is_json THEN CASE WHEN regexp_full_match(et_t, '[+-]?[0-9]+') THEN TRY_CAST(et_t AS BIGINT) END
         WHEN regexp_full_match(et_csv, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN epoch_ms(TRY_CAST(et_csv AS TIMESTAMP)) END AS et,
    CASE WHEN regexp_full_match(payee_t, '[+-]?[0-9]+') THEN TRY_CAST(payee_t AS BIGINT) END AS payee,
    CASE WHEN regexp_full_match(ben_t, '[+-]?[0-9]+') THEN TRY_CAST(ben_t AS BIGINT) END AS ben,
    CASE WHEN regexp_full_match(ing_t, '[+-]?[0-9]+') THEN TRY_CAST(ing_t AS BIGINT) END AS ing,
    CASE WHEN regexp_full_match(amount_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(amount_t AS DECIMAL(18,2)) END AS amount
  FROM v
),
parsed AS (
  SELECT msgOffset,
    coalesce(CASE WHEN is_json THEN json_ok AND tx IS NOT NULL AND et IS NOT NULL AND payee IS NOT NULL
                                    AND ben IS NOT NULL AND ing IS NOT NULL
                                    AND NOT (amount_t IS NOT NULL AND amount IS NULL)
                                    AND (type_t IS NULL OR type_t IN ('CSH', 'CRD'))
                  ELSE csv_shape AND tx IS NOT NULL AND et IS NOT NULL AND payee IS NOT NULL
                       AND ben IS NOT NULL AND ing IS NOT NULL AND amount IS NOT NULL END, false) AS accepted,
    tx, et, payee, ben, amount, CASE WHEN type_t IN ('CSH', 'CRD') THEN type_t END AS ptype, ing
  FROM t
)"""

INGEST_PAYMENT_LINES_SQL = "WITH " + _LINES + """
SELECT msgOffset, accepted,
       CASE WHEN accepted THEN tx END AS transactionId, CASE WHEN accepted THEN et END AS eventTime,
       CASE WHEN accepted THEN payee END AS payeeId, CASE WHEN accepted THEN ben END AS beneficiaryId,
       CASE WHEN accepted THEN amount END AS paymentAmount, CASE WHEN accepted THEN ptype END AS paymentType,
       CASE WHEN accepted THEN ing END AS ingestionTimestamp
FROM parsed"""

UNION_STREAMS_SQL = "WITH " + _LINES + """
SELECT *, 'payments' AS origin FROM payments
UNION ALL
SELECT tx, et, payee, ben, amount, ptype, ing, 'payment_lines' FROM parsed WHERE accepted"""

CONNECT_COMAP_SQL = """
SELECT 'payment' AS side, transactionId AS id, payeeId AS party, eventTime AS ts FROM payments
UNION ALL
SELECT 'order', seq, user, epoch_ms(rowtime) FROM product_orders"""

DEBUG_SINK_SQL = "SELECT count(*) AS rows FROM payments"

OBSERVED_METRICS_SQL = "SELECT count(*) AS rows, avg(paymentAmount)::DOUBLE AS avgAmount FROM payments"

TUMBLING_GLOBAL_AGG_SQL = f"""
WITH {_P}
SELECT epoch_ms(eventTime - eventTime % 2000) AS windowStart, count(*) AS payments,
       CAST(sum(paymentAmount) AS DECIMAL(38,2)) AS total, max(paymentAmount) AS maxAmount
FROM p GROUP BY eventTime - eventTime % 2000"""

SLIDING_KEYED_SUM_SQL = f"""
WITH {_P},
w AS (SELECT *, eventTime - eventTime % 500 - k * 500 AS ws FROM p, range(5) t(k))
SELECT payeeId, epoch_ms(ws) AS windowStart, epoch_ms(ws + 2500) AS windowEnd, count(*) AS payments,
       CAST(sum(paymentAmount) AS DECIMAL(38,2)) AS total
FROM w GROUP BY payeeId, ws"""

SLIDING_COUNT_WINDOW_SQL = f"""
WITH {_P},
n AS (SELECT *, row_number() OVER (PARTITION BY payeeId ORDER BY ingestionTimestamp, transactionId) AS n FROM p),
s AS (SELECT *, sum(paymentAmount) OVER (PARTITION BY payeeId ORDER BY n ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
                  AS total,
             count(*) OVER (PARTITION BY payeeId ORDER BY n ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS rows
      FROM n)
SELECT payeeId, n, transactionId, CAST(rows AS INTEGER) AS rows, CAST(total AS DECIMAL(38,2)) AS total
FROM s WHERE n % 5 = 0"""
