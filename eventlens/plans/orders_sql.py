"""Reference SQL (DuckDB) for the order jobs in :mod:`.orders`."""

_O = "o AS (SELECT DISTINCT * FROM product_orders)"

RUNNING_SUM_SQL = f"""
WITH {_O}
SELECT seq, user, amount,
       coalesce(sum(amount) OVER (PARTITION BY user ORDER BY seq), 0) AS total
FROM o"""

GROUP_SUM_HAVING_SQL = f"""
WITH {_O}
SELECT user, sum(amount) AS total FROM o GROUP BY user HAVING sum(amount) >= 500"""

REPLICATE_ROWS_SQL = """
SELECT product, 4 * count(*) AS rows, 4 * sum(amount) AS amountSum FROM product_orders GROUP BY product"""

UNION_ALL_FILTERED_SQL = """
SELECT seq, user, product, amount, 'amount' AS branch FROM product_orders WHERE amount > 90
UNION ALL
SELECT seq, user, product, amount, 'lamp' AS branch FROM product_orders WHERE product = 'lamp'"""

CLASSIFY_GROUP_MEAN_SQL = f"""
WITH {_O}
SELECT product, time_bucket(INTERVAL 1 HOUR, rowtime) AS windowStart,
       CAST(trunc(sum(amount) / count(*)) AS BIGINT) AS meanAmount,
       CASE WHEN CAST(trunc(sum(amount) / count(*)) AS BIGINT) = 50 THEN 1 ELSE 99 END AS label
FROM o WHERE amount IS NOT NULL
GROUP BY product, time_bucket(INTERVAL 1 HOUR, rowtime)"""

TUMBLING_KEYED_SUM_SQL = f"""
WITH {_O}
SELECT product, epoch_ms(epoch_ms(rowtime) - epoch_ms(rowtime) % 5000) AS windowStart,
       epoch_ms(epoch_ms(rowtime) - epoch_ms(rowtime) % 5000 + 5000) AS windowEnd,
       sum(amount) AS total, count(*) AS orders
FROM o GROUP BY product, epoch_ms(rowtime) - epoch_ms(rowtime) % 5000"""

SQL_TUMBLE_SQL = f"""
WITH {_O},
w AS (SELECT *, epoch_ms(rowtime) - epoch_ms(rowtime) % 3600000 AS ws FROM o)
SELECT product, epoch_ms(ws) AS wStart, epoch_ms(ws + 3600000) AS wEnd, epoch_ms(ws + 3599999) AS wRowtime,
       count(*) AS orders, sum(amount) AS amountSum
FROM w GROUP BY product, ws"""

SQL_HOP_SQL = f"""
WITH {_O},
w AS (SELECT *, epoch_ms(rowtime) - epoch_ms(rowtime) % 3600000 - k * 3600000 AS ws FROM o, range(24) t(k))
SELECT product, epoch_ms(ws) AS wStart, epoch_ms(ws + 86400000) AS wEnd, count(*) AS orders,
       sum(amount) AS amountSum
FROM w GROUP BY product, ws"""

SQL_SESSION_SQL = f"""
WITH {_O},
p AS (SELECT *, epoch_ms(rowtime) AS ms,
             lag(epoch_ms(rowtime)) OVER (PARTITION BY user ORDER BY rowtime, seq) AS prev FROM o),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ms - prev > 43200000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY user ORDER BY rowtime, seq) AS sn FROM p)
SELECT user, epoch_ms(min(ms)) AS sStart, epoch_ms(max(ms) + 43200000 - 1) AS sRowtime,
       count(*) AS orders, sum(amount) AS amountSum
FROM s GROUP BY user, sn"""

CSV_INSERT_SQL = SQL_TUMBLE_SQL

TEXT_SINK_SQL = """
SELECT concat_ws(',', coalesce(CAST(user AS VARCHAR), ''), coalesce(product, ''),
                 coalesce(CAST(amount AS VARCHAR), ''),
                 coalesce(strftime(rowtime, '%Y-%m-%d %H:%M:%S.%g'), '')) AS line
FROM product_orders"""

LIST_STORE_SINK_SQL = f"""
WITH {_O}
SELECT user, list(product ORDER BY seq DESC) AS products FROM o GROUP BY user"""

BUFFERED_SINK_SQL = None

PROCESSING_TIME_TUMBLE_SQL = """
WITH m AS (SELECT DISTINCT * FROM order_messages)
SELECT time_bucket(INTERVAL 1 MINUTE, receivedAt) AS windowStart,
       time_bucket(INTERVAL 1 MINUTE, receivedAt) + INTERVAL 1 MINUTE AS windowEnd, count(*) AS messages
FROM m GROUP BY 1"""

_ACCEPTED = r"""
m AS (SELECT DISTINCT * FROM order_messages),
j AS (SELECT seq, CASE WHEN json_valid(value) AND starts_with(value, '{') THEN value END AS v FROM m),
f AS (
  SELECT seq,
         CASE WHEN json_type(v, '$.transactionId') = 'VARCHAR' THEN json_extract_string(v, '$.transactionId') END
           AS transactionId,
         json_extract_string(v, '$.orderTime') AS ot,
         CASE WHEN json_type(v, '$.orderItems') = 'OBJECT' THEN json_extract(v, '$.orderItems') END AS items
  FROM j WHERE v IS NOT NULL
),
g AS (
  SELECT seq, transactionId,
         CASE WHEN regexp_full_match(ot, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z')
              THEN TRY_CAST(replace(replace(ot, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS orderTime,
         json_extract_string(items, '$.orderItemId') AS orderItemId,
         json_extract_string(items, '$.price') AS price_t,
         CASE WHEN json_type(items, '$.itemLinkIds') = 'OBJECT' THEN json_extract(items, '$.itemLinkIds') END AS links
  FROM f
),
acc AS (
  SELECT seq, transactionId, orderTime, orderItemId,
         CASE WHEN regexp_full_match(price_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(price_t AS DECIMAL(18,2)) END AS price,
         json_extract_string(links, '$.linkId') AS linkId,
         CASE WHEN regexp_full_match(json_extract_string(links, '$.price'),
                                     '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(json_extract_string(links, '$.price') AS DECIMAL(18,2)) END AS linkPrice
  FROM g WHERE transactionId IS NOT NULL AND orderTime IS NOT NULL
)"""

INGEST_NESTED_ORDERS_SQL = "WITH " + _ACCEPTED + " SELECT * FROM acc"

NESTED_ORDERS_TO_CSV_SQL = "WITH " + _ACCEPTED + r"""
SELECT seq, concat_ws('|', coalesce(transactionId, ''), coalesce(strftime(orderTime, '%Y-%m-%d %H:%M:%S.%g'), ''),
                      coalesce(orderItemId, ''), coalesce(CAST(price AS VARCHAR), ''),
                      coalesce(linkId, ''), coalesce(CAST(linkPrice AS VARCHAR), '')) AS csvLine
FROM acc"""

ORDER_REVENUE_HOURLY_SQL = "WITH " + _ACCEPTED + r"""
SELECT time_bucket(INTERVAL 1 HOUR, orderTime) AS windowStart, count(*) AS orders,
       CAST(sum(price) AS DECIMAL(38,2)) AS itemRevenue, CAST(sum(linkPrice) AS DECIMAL(38,2)) AS linkRevenue,
       count(*) FILTER (WHERE orderItemId IS NULL) AS withoutItems
FROM acc GROUP BY 1"""

KEYED_TICK_TABLE_SQL = """
WITH k AS (SELECT count(DISTINCT user) AS n FROM product_orders)
SELECT CAST(key AS INTEGER) AS key, epoch_ms(i * 1000) AS rowtime, 'tick' AS payload
FROM k, range(k.n) r(key), range(60) s(i)"""

CASCADED_WINDOW_QUERY_SQL = """
WITH t1 AS (SELECT key, i * 10 AS ms FROM range(10) a(key), range(6000) b(i)),
t2 AS (SELECT key, 5000 + i * 5000 AS ms FROM range(5) a(key), range(12) b(i)),
a AS (SELECT key, ms, count(*) OVER (PARTITION BY key ORDER BY ms RANGE BETWEEN 10000 PRECEDING AND CURRENT ROW)
             AS cnt FROM t1),
b AS (SELECT key, CASE WHEN floor(sum(cnt) / count(*)) = 101 THEN 1 ELSE 99 END AS correct,
             ms - ms % 10000 + 9999 AS wr
      FROM a WHERE ms > 1000 GROUP BY key, ms - ms % 10000),
c AS (SELECT b.wr AS ms, b.correct FROM t2 JOIN b ON t2.key = b.key AND t2.ms BETWEEN b.wr AND b.wr + 10000)
SELECT epoch_ms(ms - ms % 20000) AS windowStart, CAST(sum(correct) AS BIGINT) AS correctSum
FROM c GROUP BY ms - ms % 20000"""
