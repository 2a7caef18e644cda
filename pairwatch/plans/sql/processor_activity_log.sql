-- The processor's console lines: count updates, deadlines started and alerts.
WITH messages AS (
  SELECT partition_id, record_offset, any_value(key) AS key, any_value(record_ts) AS ts
  FROM topic_records
  WHERE key IS NOT NULL AND value IS NOT NULL
  GROUP BY partition_id, record_offset
), seen AS (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY ts, partition_id, record_offset) AS n,
         min(ts) OVER (PARTITION BY key) AS first_ts
  FROM messages
), facts AS (
  SELECT key, first_ts, count(*) FILTER (WHERE ts <= first_ts + INTERVAL 300 SECOND) AS n_due
  FROM seen GROUP BY key, first_ts
)
SELECT 'count' AS kind, key, n, ts AS at, 'key: ' || key || '    =>    count: ' || CAST(n AS VARCHAR) AS line FROM seen
UNION ALL
SELECT 'deadline', key, 1, first_ts, '//// A scheduler is launching for the log with key: ' || key || ' ' FROM facts
UNION ALL
SELECT 'alert', key, 1, first_ts + INTERVAL 300 SECOND,
       'ALERT : 5 Minutes passed for the log with key: ' || key || ' and there are no successive messages.'
FROM facts WHERE n_due = 1
