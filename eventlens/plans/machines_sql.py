"""Reference SQL (DuckDB) for the machine-event jobs in :mod:`.machines`.

The state machine is written as a recursive walk over each address's
events, one step per event, instead of the composed transition maps the
Spark plan uses.
"""

_DECODED = r"""
m AS (SELECT DISTINCT * FROM machine_messages),
h AS (SELECT msgOffset, receivedAt, octet_length(message) AS len, hex(message) AS x FROM m),
u AS (
  SELECT msgOffset, receivedAt, len,
    CASE WHEN len = 8 THEN
      CAST(('0x' || substr(x, 1, 2))::INTEGER AS BIGINT) + ('0x' || substr(x, 3, 2))::INTEGER * 256
      + ('0x' || substr(x, 5, 2))::INTEGER * 65536 + CAST(('0x' || substr(x, 7, 2))::INTEGER AS BIGINT) * 16777216
    END AS addr_u,
    CASE WHEN len = 8 THEN
      CAST(('0x' || substr(x, 9, 2))::INTEGER AS BIGINT) + ('0x' || substr(x, 11, 2))::INTEGER * 256
      + ('0x' || substr(x, 13, 2))::INTEGER * 65536 + CAST(('0x' || substr(x, 15, 2))::INTEGER AS BIGINT) * 16777216
    END AS ord
  FROM h
),
dec AS (
  SELECT msgOffset, receivedAt, coalesce(len = 8 AND ord <= 6, false) AS valid,
    CASE WHEN len = 8 AND ord <= 6 THEN
      CAST(CASE WHEN addr_u >= 2147483648 THEN addr_u - 4294967296 ELSE addr_u END AS INTEGER) END AS sourceAddress,
    CASE WHEN len = 8 AND ord <= 6 THEN chr(97 + CAST(ord AS INTEGER)) END AS eventType
  FROM u
)"""

INGEST_BINARY_EVENTS_SQL = "WITH " + _DECODED + " SELECT msgOffset, valid, sourceAddress, eventType FROM dec"

_ALERTS = "RECURSIVE " + _DECODED + r""",
ev AS (SELECT msgOffset, sourceAddress, eventType,
              row_number() OVER (PARTITION BY sourceAddress ORDER BY msgOffset) AS rn
       FROM dec WHERE valid),
step(addr, rn, state, msgOffset, eventType, alert) AS (
  SELECT DISTINCT sourceAddress, CAST(0 AS BIGINT), 'Initial', CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), false
  FROM ev
  UNION ALL
  SELECT e.sourceAddress, e.rn,
    CASE WHEN t.nxt IS NULL THEN s.state WHEN t.nxt = 'Terminal' THEN 'Initial' ELSE t.nxt END,
    e.msgOffset, e.eventType, t.nxt IS NULL
  FROM step s
  JOIN ev e ON e.sourceAddress = s.addr AND e.rn = s.rn + 1
  LEFT JOIN (VALUES ('Initial', 'a', 'W'), ('Initial', 'c', 'X'), ('W', 'b', 'Y'), ('X', 'b', 'Y'),
                    ('X', 'd', 'Z'), ('Y', 'e', 'Z'), ('Z', 'g', 'Terminal')) t(st, ev, nxt)
    ON t.st = s.state AND t.ev = e.eventType
),
before AS (
  SELECT s.msgOffset, s.addr, s.eventType, s.alert,
         lag(s.state) OVER (PARTITION BY s.addr ORDER BY s.rn) AS prior
  FROM step s
),
alerts AS (SELECT msgOffset, addr AS sourceAddress, prior AS state, eventType FROM before WHERE alert)"""

STATE_MACHINE_ALERTS_SQL = "WITH " + _ALERTS + " SELECT * FROM alerts"

ALERT_REPORT_SQL = "WITH " + _ALERTS + r"""
SELECT msgOffset,
       'ALERT ' || ((CAST(sourceAddress AS BIGINT) & 4294967295) >> 24) || '.'
       || (((CAST(sourceAddress AS BIGINT) & 4294967295) >> 16) & 255) || '.'
       || (((CAST(sourceAddress AS BIGINT) & 4294967295) >> 8) & 255) || '.'
       || ((CAST(sourceAddress AS BIGINT) & 4294967295) & 255) || ' : ' || state || ' -> ' || eventType AS report
FROM alerts"""

MACHINE_ALERT_RATES_SQL = "WITH " + _ALERTS + r"""
SELECT d.sourceAddress, time_bucket(INTERVAL 1 HOUR, d.receivedAt) AS windowStart, count(*) AS events,
       count(a.msgOffset) AS alerts, count(a.msgOffset) / count(*) AS alertRate
FROM dec d LEFT JOIN alerts a USING (msgOffset)
WHERE d.valid
GROUP BY 1, 2"""

KEY_AND_PARTITION_COUNTS_SQL = "WITH " + _DECODED + r""",
v AS (SELECT CAST(sourceAddress AS BIGINT) AS address, msgOffset % 128 AS part FROM dec WHERE valid)
SELECT 'key' AS level, address AS id, count(*) AS rows FROM v GROUP BY address
UNION ALL SELECT 'partition', part, count(*) FROM v GROUP BY part
UNION ALL SELECT 'all', NULL, count(*) FROM v"""
