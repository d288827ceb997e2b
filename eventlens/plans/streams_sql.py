"""Reference SQL (DuckDB) for the streaming jobs in :mod:`.streams`: the
batch result the stream must converge to."""

SQL_OVER_STREAM_SQL = """
SELECT DISTINCT seq, userId, itemId, ts FROM user_behavior WHERE action = 'bug'"""

BUCKETED_FILE_SINK_SQL = """
SELECT product, count(DISTINCT seq) AS rows FROM product_orders GROUP BY product"""

QUERYABLE_LATEST_SQL = """
WITH n AS (SELECT DISTINCT * FROM numbered_events)
SELECT key, max(seq) AS latestSeq, arg_max(eventTime, seq) AS eventTime,
       arg_max(sequenceNumber, seq) AS sequenceNumber, arg_max(payload, seq) AS payload, count(*) AS records
FROM n GROUP BY key"""

KAFKA_SOURCE_SQL = """
WITH places AS (
  SELECT partitionId, arg_max(nextOffset, commitSeq) AS nextOffset FROM offset_commits
  WHERE groupId = 'con1' AND topic = 't1' GROUP BY partitionId
)
SELECT msgKey AS key, value, partitionId AS partition, msgOffset AS "offset", publishedAt AS timestamp
FROM topic_records LEFT JOIN places USING (partitionId)
WHERE topic = 't1' AND msgOffset >= coalesce(nextOffset, 0)"""

LIVE_WINDOW_COUNTS_SQL = """
SELECT action, epoch_ms(ts - ts % 60000) AS windowStart, count(DISTINCT seq) AS events, 0 AS revisions
FROM user_behavior GROUP BY ALL"""
