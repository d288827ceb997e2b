"""Reference SQL (DuckDB) for the jobs in :mod:`.customers`."""

_CLICKS = """b AS (SELECT DISTINCT * FROM user_behavior),
c AS (SELECT * FROM b WHERE action = 'click' AND userId IS NOT NULL)"""

TOP_ITEMS_HOURLY_SQL = """
WITH v AS (SELECT ts // 3600000 * 3600000 AS ws, itemId, count(DISTINCT seq) AS views
           FROM user_behavior GROUP BY ALL)
SELECT epoch_ms(ws) AS windowStart, row_number() OVER (PARTITION BY ws ORDER BY views DESC, itemId) AS rank,
       itemId, views
FROM v QUALIFY rank <= 10"""

ITEM_RECALL_SQL = f"""
WITH {_CLICKS},
s AS (SELECT userId, itemId, ts, lead(itemId) OVER w AS nextItemId, lead(ts) OVER w AS nextTs
      FROM c WINDOW w AS (PARTITION BY userId ORDER BY ts, seq)),
p AS (SELECT itemId, nextItemId, count(DISTINCT userId) AS users FROM s
      WHERE nextTs - ts <= 1800000 AND itemId <> nextItemId GROUP BY ALL)
SELECT itemId, row_number() OVER (PARTITION BY itemId ORDER BY users DESC, nextItemId) AS rank, nextItemId, users
FROM p QUALIFY rank <= 10"""

ORDER_ATTRIBUTION_SQL = f"""
WITH {_CLICKS},
o AS (SELECT DISTINCT *, epoch_ms(rowtime) AS t FROM product_orders)
SELECT o.seq AS orderSeq, o."user", o.amount, c.seq AS clickSeq, c.itemId, o.t - c.ts AS lagMs
FROM o LEFT JOIN c ON c.userId = o."user" AND c.ts BETWEEN o.t - 1800000 AND o.t
QUALIFY row_number() OVER (PARTITION BY o.seq ORDER BY c.ts DESC NULLS LAST, c.seq DESC) = 1"""

USER_PROFILES_SQL = """
WITH b AS (SELECT DISTINCT * FROM user_behavior WHERE userId IS NOT NULL),
o AS (SELECT DISTINCT * FROM product_orders WHERE "user" IS NOT NULL),
a AS (SELECT userId, count(*) AS events, count(DISTINCT ts // 86400000) AS days, min(ts) AS f, max(ts) AS l
      FROM b GROUP BY userId),
k AS (SELECT userId, lower(trim(category)) AS category FROM b WHERE category IS NOT NULL
      GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY userId ORDER BY count(*) DESC, lower(trim(category))) = 1),
s AS (SELECT "user" AS userId, count(*) AS orders, sum(amount) AS spend FROM o GROUP BY ALL)
SELECT userId, coalesce(events, 0) AS events, coalesce(days, 0) AS activeDays, f AS firstTs, l AS lastTs,
       category AS topCategory, coalesce(orders, 0) AS orders, CAST(coalesce(spend, 0) AS BIGINT) AS spend
FROM a LEFT JOIN k USING (userId) FULL JOIN s USING (userId)"""
