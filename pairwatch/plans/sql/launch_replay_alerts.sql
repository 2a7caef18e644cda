-- The alerts each processor launch raised over the records it read.
WITH messages AS (
  SELECT partition_id, record_offset, any_value(key) AS key, any_value(record_ts) AS ts
  FROM topic_records
  WHERE key IS NOT NULL AND value IS NOT NULL
  GROUP BY partition_id, record_offset
), seen AS (
  SELECT l.launch_id, l.stopped_at, m.key, m.ts, min(m.ts) OVER (PARTITION BY l.launch_id, m.key) AS first_ts
  FROM messages m JOIN processor_launches l
    ON l.started_at < m.ts AND (l.stopped_at IS NULL OR m.ts <= l.stopped_at)
), launch_alerts AS (
  SELECT launch_id, key, first_ts, first_ts + INTERVAL 300 SECOND AS deadline
  FROM seen GROUP BY launch_id, key, first_ts, stopped_at
  HAVING count(*) FILTER (WHERE ts <= first_ts + INTERVAL 300 SECOND) = 1
     AND (stopped_at IS NULL OR first_ts + INTERVAL 300 SECOND <= stopped_at)
)
SELECT launch_id, key, first_ts, deadline FROM launch_alerts
