-- After merging every day: verdicts as of midnight after the last day.
WITH messages AS (
  SELECT partition_id, record_offset, any_value(key) AS key, any_value(record_ts) AS ts
  FROM topic_records WHERE key IS NOT NULL AND value IS NOT NULL
  GROUP BY partition_id, record_offset
), as_of AS (
  SELECT timezone('UTC', CAST(CAST(timezone('UTC', max(ts)) AS DATE) + 1 AS TIMESTAMP)) AS as_of FROM messages
), seen AS (
  SELECT key, ts, min(ts) OVER (PARTITION BY key) AS first_ts FROM messages
), facts AS (
  SELECT key, first_ts, first_ts + INTERVAL 300 SECOND AS deadline, count(*) AS n_total,
         count(*) FILTER (WHERE ts <= first_ts + INTERVAL 300 SECOND) AS n_due
  FROM seen GROUP BY key, first_ts
)
SELECT key, first_ts, deadline, n_total, n_due,
       CASE WHEN deadline > a.as_of THEN 'pending' WHEN n_due = 1 THEN 'alert' ELSE 'complete' END AS status,
       NOT (deadline <= a.as_of AND n_due >= 2 AND n_total = n_due) AS tracked
FROM facts, as_of a
