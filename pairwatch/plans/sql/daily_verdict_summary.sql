-- Per UTC day of each key's first message: keys, messages, alerts, completions, alert rate.
WITH messages AS (
  SELECT partition_id, record_offset, any_value(key) AS key, any_value(record_ts) AS ts
  FROM topic_records
  WHERE key IS NOT NULL AND value IS NOT NULL
  GROUP BY partition_id, record_offset
), facts AS (
  SELECT key, min(ts) AS first_ts, count(*) AS n_total
  FROM messages GROUP BY key
), due AS (
  SELECT f.key, f.first_ts, f.n_total,
         count(*) FILTER (WHERE m.ts <= f.first_ts + INTERVAL 300 SECOND) AS n_due
  FROM facts f JOIN messages m USING (key)
  GROUP BY f.key, f.first_ts, f.n_total
)
SELECT CAST(timezone('UTC', first_ts) AS DATE) AS day,
       count(*) AS n_keys, sum(n_total) AS n_messages,
       count(*) FILTER (WHERE n_due = 1) AS n_alerts,
       count(*) FILTER (WHERE n_due >= 2) AS n_complete,
       count(*) FILTER (WHERE n_due = 1) / count(*) AS alert_rate
FROM due GROUP BY 1
