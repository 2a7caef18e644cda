-- Alerts and completions for timeouts of 60 to 600 seconds.
WITH messages AS (
  SELECT partition_id, record_offset, any_value(key) AS key, any_value(value) AS value,
         any_value(record_ts) AS ts
  FROM topic_records
  WHERE key IS NOT NULL AND value IS NOT NULL
  GROUP BY partition_id, record_offset
), seen AS (
  SELECT key, ts, min(ts) OVER (PARTITION BY key) AS first_ts FROM messages
), timeouts AS (
  SELECT CAST(t AS INTEGER) AS timeout_s FROM range(60, 601, 60) r(t)
), per_key AS (
  SELECT timeout_s, key, count(*) FILTER (WHERE ts <= first_ts + to_seconds(timeout_s)) AS n_due
  FROM seen, timeouts GROUP BY timeout_s, key
)
SELECT timeout_s, count(*) FILTER (WHERE n_due = 1) AS n_alert, count(*) FILTER (WHERE n_due > 1) AS n_complete
FROM per_key GROUP BY timeout_s
