"""Reference SQL (DuckDB) for the page-view jobs in :mod:`.behaviour`.

Each statement states the result directly over the raw tables; running
maxima and previous rows are plain window functions here, the Spark plans
compute them with two-level scans.
"""

_B = "b AS (SELECT DISTINCT * FROM user_behavior)"

EVENT_TIME_LABELS_SQL = f"""
WITH {_B}
SELECT seq, ts, epoch_ms(ts) AS eventTime, strftime(epoch_ms(ts), '%Y-%m-%d %H:%M:%S.%g') AS tsText,
       CAST(epoch_ms(ts) AS DATE) AS day
FROM b"""

BOUNDED_WATERMARK_SQL = f"""
WITH {_B},
m AS (SELECT seq, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
      FROM b)
SELECT seq, ts, greatest(coalesce(prev, ts), ts) - 10000 AS watermark,
       coalesce(greatest(prev - 10000 - ts, 0), 0) AS lateness
FROM m"""

LATE_EVENT_SPLIT_SQL = f"""
WITH {_B},
m AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
      FROM b)
SELECT seq, userId, ts, ts - ts % 3000 AS windowStart,
       coalesce(ts - ts % 3000 + 2999 <= prev - 10000, false) AS isLate
FROM m"""

ALLOWED_LATENESS_SQL = f"""
WITH {_B},
m AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS wm
      FROM b),
f AS (SELECT action, ts - ts % 60000 AS ws,
             coalesce(ts - ts % 60000 + 59999 + 300000 <= wm, false) AS dropped,
             coalesce(ts - ts % 60000 + 59999 <= wm, false) AS closed
      FROM m)
SELECT action, epoch_ms(ws) AS windowStart,
       sum(CASE WHEN NOT dropped THEN 1 ELSE 0 END) AS events,
       sum(CASE WHEN closed AND NOT dropped THEN 1 ELSE 0 END) AS revisions,
       sum(CASE WHEN dropped THEN 1 ELSE 0 END) AS dropped
FROM f GROUP BY ALL"""

SLIDING_PV_UV_SQL = f"""
WITH {_B},
w AS (SELECT userId, ts - ts % 1000 - k * 1000 AS windowStart FROM b, range(5) t(k))
SELECT windowStart, windowStart + 5000 AS windowEnd, count(*) AS pv,
       count(DISTINCT coalesce(CAST(userId AS VARCHAR), 'null-user')) AS uv
FROM w GROUP BY windowStart"""

_SESSIONS = f"""{_B},
o AS (SELECT *, lag(ts) OVER (PARTITION BY userId ORDER BY ts, seq) AS prevTs
      FROM b WHERE userId IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prevTs IS NULL OR ts - prevTs > 1800000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY userId ORDER BY ts, seq) AS sessionNo
      FROM o),
sessions AS (
  SELECT userId, min(ts) AS sessionStart, max(ts) + 1800000 AS sessionEnd, count(*) AS events,
         arg_min(itemId, (ts, seq)) AS firstItemId, arg_min(action, (ts, seq)) AS firstAction
  FROM s GROUP BY userId, sessionNo)"""

SESSION_SUM_SQL = f"WITH {_SESSIONS} SELECT * FROM sessions"

DAILY_USER_ACTIVITY_SQL = f"""
WITH {_SESSIONS},
per_user AS (SELECT CAST(epoch_ms(ts) AS DATE) AS day, userId, count(*) AS n FROM b GROUP BY ALL),
daily AS (SELECT day, sum(n) AS pv, count(*) AS uv, max(CASE WHEN userId IS NOT NULL THEN n END) AS top
          FROM per_user GROUP BY day),
sd AS (SELECT CAST(epoch_ms(sessionStart) AS DATE) AS day, count(*) AS sessions FROM sessions GROUP BY 1)
SELECT d.day, d.pv, d.uv, coalesce(sd.sessions, 0) AS sessions, coalesce(d.top, 0) / d.pv AS botShare
FROM daily d LEFT JOIN sd USING (day)"""

TRAILING_RANGE_COUNT_SQL = f"""
WITH {_B}
SELECT seq, userId, ts,
       count(*) OVER (PARTITION BY userId ORDER BY ts RANGE BETWEEN 10000 PRECEDING AND CURRENT ROW) AS cnt
FROM b"""

TUMBLING_WINDOW_SUMMARY_SQL = f"""
WITH {_B}
SELECT userId, ts - ts % 3000 AS windowStart, ts - ts % 3000 + 3000 AS windowEnd, count(*) AS events,
       min(ts) AS firstTs, max(ts) AS lastTs
FROM b GROUP BY userId, ts - ts % 3000"""

WINDOW_JOIN_SQL = f"""
WITH {_B}
SELECT c.userId, c.ts - c.ts % 2000 AS windowStart, c.seq AS clickSeq, l.seq AS loginSeq
FROM b c JOIN b l ON c.userId = l.userId AND c.ts - c.ts % 2000 = l.ts - l.ts % 2000
WHERE c.action = 'click' AND l.action = 'login'"""

INTERVAL_JOIN_SQL = f"""
WITH {_B}, o AS (SELECT DISTINCT * FROM product_orders)
SELECT o.seq AS orderSeq, b.seq AS behaviorSeq, o.user, epoch_ms(o.rowtime) - b.ts AS gapMs
FROM o JOIN b ON o.user = b.userId
 AND epoch_ms(o.rowtime) BETWEEN b.ts AND b.ts + 10000"""

BROADCAST_LOOKUP_SQL = f"""
WITH {_B}, r AS (SELECT DISTINCT * FROM match_rules WHERE kind = 'pair')
SELECT b.seq, b.action,
       (SELECT arg_max(r.name, (r.seq, r.name)) FROM r WHERE r.first = b.action AND r.seq <= b.ts) AS ruleName
FROM b"""

CONSECUTIVE_PATTERN_SQL = f"""
WITH {_B},
p AS (SELECT *, lag(action) OVER (PARTITION BY userId ORDER BY seq) AS previousAction
      FROM b WHERE userId IS NOT NULL),
pat AS (SELECT DISTINCT * FROM match_rules WHERE kind = 'pattern'),
inforce AS (SELECT p.*, (SELECT arg_max(struct_pack(name := pat.name, f := pat.first, s := pat.second),
                                        (pat.seq, pat.name))
                         FROM pat WHERE pat.seq <= p.ts) AS rule
            FROM p)
SELECT seq, userId, rule.name AS patternName, previousAction, action
FROM inforce
WHERE rule IS NOT NULL AND previousAction = rule.f AND action = rule.s"""

PAIR_MATCH_SQL = f"""
WITH {_B},
r AS (SELECT DISTINCT * FROM match_rules WHERE kind = 'pair'),
names AS (SELECT DISTINCT name FROM r),
tagged AS (
  SELECT b.userId, b.seq, n.name AS ruleName,
         (SELECT arg_max(struct_pack(f := r.first, s := r.second), r.seq) FROM r
          WHERE r.name = n.name AND r.seq <= b.ts) AS v, b.action
  FROM b, names n WHERE b.userId IS NOT NULL
),
t AS (SELECT userId, seq, ruleName, action = v.f AS opens, action = v.s AS closes
      FROM tagged WHERE v IS NOT NULL)
SELECT o.userId, o.ruleName, o.seq AS firstSeq, min(c.seq) AS secondSeq
FROM t o JOIN t c ON c.userId = o.userId AND c.ruleName = o.ruleName AND c.seq > o.seq AND c.closes
WHERE o.opens
GROUP BY ALL"""

DOCUMENT_UPSERT_SINK_SQL = f"""
WITH {_B}
SELECT CAST(userId AS VARCHAR) AS docId, max(seq) AS seq, arg_max(itemId, seq) AS itemId,
       arg_max(action, seq) AS action, arg_max(ts, seq) AS ts
FROM b WHERE userId IS NOT NULL GROUP BY userId"""

JSON_FEED_SINK_SQL = None

LATE_EVENT_OUTPUTS_SQL = f"""
WITH s AS ({LATE_EVENT_SPLIT_SQL})
SELECT 'late' AS output, seq, userId, windowStart, windowStart + 3000 AS windowEnd, 1 AS events, ts AS firstTs,
       ts AS lastTs
FROM s WHERE isLate
UNION ALL
SELECT 'onTime', NULL, userId, windowStart, windowStart + 3000, count(*), min(ts), max(ts)
FROM s WHERE NOT isLate GROUP BY userId, windowStart"""
