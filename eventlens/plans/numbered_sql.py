"""Reference SQL (DuckDB) for the numbered-event jobs in :mod:`.numbered`."""

_N = "n AS (SELECT DISTINCT * FROM numbered_events)"

RUNNING_TEXT_LENGTH_SQL = f"""
WITH {_N}
SELECT seq, key, sum(coalesce(length(payload), 0)) OVER (PARTITION BY key ORDER BY seq) AS totalLength FROM n"""

RUNNING_ROW_INDEX_SQL = f"""
WITH {_N}
SELECT seq, key, row_number() OVER (PARTITION BY key ORDER BY seq) AS rowIndex FROM n"""

SEQUENCE_AUDIT_SQL = f"""
WITH {_N},
p AS (SELECT seq, key, coalesce(lag(sequenceNumber) OVER (PARTITION BY key ORDER BY seq), 0) AS previousNumber,
             sequenceNumber FROM n)
SELECT seq, key, previousNumber, sequenceNumber, sequenceNumber - previousNumber <> 1 AS exactlyOnceViolation,
       sequenceNumber - previousNumber > 1 AS atLeastOnceViolation
FROM p WHERE sequenceNumber - previousNumber <> 1"""

KEYED_COLLECTIONS_SQL = f"""
WITH {_N},
latest AS (SELECT key, sequenceNumber, arg_max(payload, seq) AS p FROM n GROUP BY key, sequenceNumber),
maps AS (SELECT key, map(list(sequenceNumber), list(p)) AS bySequence FROM latest GROUP BY key),
lists AS (SELECT key, list(payload ORDER BY seq) AS inOrder FROM n GROUP BY key)
SELECT key, list_reverse(inOrder) AS newestFirst, inOrder, bySequence FROM lists JOIN maps USING (key)"""

WINDOW_CONTENTS_SQL = f"""
WITH {_N}
SELECT key, eventTime - eventTime % 3600000 AS windowStart,
       list(struct_pack(seq := seq, sequenceNumber := sequenceNumber, eventTime := eventTime, payload := payload)
            ORDER BY eventTime, seq) AS events
FROM n GROUP BY key, eventTime - eventTime % 3600000"""

WINDOW_COVERAGE_AUDIT_SQL = f"""
WITH {_N},
w AS (SELECT n.*, eventTime - eventTime % 1800000 - k * 1800000 AS ws FROM n, range(2) t(k)),
g AS (SELECT key, ws, seq, sequenceNumber - lag(sequenceNumber) OVER (PARTITION BY key, ws
                                                                    ORDER BY sequenceNumber, seq) AS d FROM w),
tops AS (SELECT key, ws, max(sequenceNumber) AS top, arg_max(seq, (sequenceNumber, seq)) AS lastSeq
         FROM w GROUP BY key, ws),
f AS (SELECT *, lag(top) OVER (PARTITION BY key ORDER BY ws) AS prevTop FROM tops),
c AS (SELECT key, seq, count(*) AS k FROM w GROUP BY key, seq)
SELECT 'gap' AS kind, key, epoch_ms(ws) AS windowStart, seq FROM g WHERE d > 1
UNION ALL SELECT 'fall', key, epoch_ms(ws), lastSeq FROM f WHERE top < prevTop
UNION ALL SELECT 'coverage', key, NULL, seq FROM c WHERE k <> 2"""

ASYNC_ENRICH_SQL = f"""
WITH {_N}
SELECT 'key-' || (((sequenceNumber % 10) + 10) % 10) AS result, count(*) AS rows FROM n GROUP BY 1"""

SEQUENCE_SOURCE_SQL = f"""
WITH {_N}, s AS (SELECT max(sequenceNumber) AS b, count(DISTINCT key) AS p FROM n)
SELECT CAST(i AS INTEGER) AS instance, v AS n FROM s, range(s.p) a(i), range(1, s.b + 1) r(v)"""
