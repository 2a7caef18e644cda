-- Decided keys and alerts per UTC hour of the deadline.
WITH messages AS (
  SELECT partition_id, record_offset, any_value(key) AS key, any_value(value) AS value,
         any_value(record_ts) AS ts
  FROM topic_records
  WHERE key IS NOT NULL AND value IS NOT NULL
  GROUP BY partition_id, record_offset
), seen AS (
  SELECT *, min(ts) OVER (PARTITION BY key) AS first_ts,
         row_number() OVER (PARTITION BY key ORDER BY ts, partition_id, record_offset) AS n
  FROM messages
), facts AS (
  SELECT key, first_ts, first_ts + INTERVAL 300 SECOND AS deadline,
         count(*) AS n_total,
         count(*) FILTER (WHERE ts <= first_ts + INTERVAL 300 SECOND) AS n_due,
         min(ts) FILTER (WHERE n = 2) AS second_ts,
         min(ts) FILTER (WHERE ts > first_ts + INTERVAL 300 SECOND) AS first_late_ts,
         max(ts) AS last_ts
  FROM seen GROUP BY key, first_ts
), verdicts AS (
  SELECT *, CASE WHEN n_due = 1 THEN 'alert' ELSE 'complete' END AS status,
         NOT (n_due >= 2 AND n_total = n_due) AS tracked
  FROM facts
)
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', deadline))) AS hour,
       count(*) AS n_decided, count(*) FILTER (WHERE status = 'alert') AS n_alerts,
       count(*) FILTER (WHERE status = 'alert') / count(*) AS alert_rate
FROM verdicts GROUP BY 1
