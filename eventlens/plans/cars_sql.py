"""Reference SQL (DuckDB) for the jobs in :mod:`.cars`."""

_C = "c AS (SELECT DISTINCT * FROM car_readings)"

COUNT_WINDOW_AVERAGE_SQL = f"""
WITH {_C},
n AS (SELECT *, row_number() OVER (PARTITION BY carId ORDER BY seq) AS rn FROM c)
SELECT carId, max(seq) AS lastSeq, CAST(trunc(sum(speed) / 2) AS BIGINT) AS avgSpeed
FROM n GROUP BY carId, (rn - 1) // 2 HAVING count(*) = 2"""

ASCENDING_WATERMARK_SQL = f"""
WITH {_C},
m AS (SELECT seq, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS maxSeen
      FROM c)
SELECT seq, ts, maxSeen - 1 AS watermark, coalesce(ts < maxSeen, false) AS outOfOrder FROM m"""

EVOLVE_SNAPSHOT_SCHEMA_SQL = """
SELECT profileId, num, street, city, state, zip,
       CASE WHEN schemaVersion = 1 THEN '123' ELSE appno END AS appno, 2 AS schemaVersion
FROM address_book"""
