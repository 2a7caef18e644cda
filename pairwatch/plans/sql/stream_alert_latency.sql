-- When a stream with four hours of allowed lateness writes each alert.
WITH arrivals AS (
  SELECT DISTINCT partition_id, record_offset, arrived_at FROM record_arrivals
), messages AS (
  SELECT t.key, t.ts, coalesce(a.arrived_at, t.ts) AS arrived_at
  FROM (SELECT partition_id, record_offset, any_value(key) AS key, any_value(record_ts) AS ts
        FROM topic_records WHERE key IS NOT NULL AND value IS NOT NULL
        GROUP BY partition_id, record_offset) t
  LEFT JOIN arrivals a USING (partition_id, record_offset)
), firsts AS (
  SELECT key, ts, min(ts) OVER (PARTITION BY key) + INTERVAL 300 SECOND AS deadline FROM messages
), alerts AS (
  SELECT key, deadline FROM firsts GROUP BY key, deadline HAVING count(*) FILTER (WHERE ts <= deadline) = 1
), progress AS (
  SELECT arrived_at, max(max(ts)) OVER (ORDER BY arrived_at) - INTERVAL 4 HOUR AS watermark
  FROM messages GROUP BY arrived_at
), marks AS (
  SELECT watermark, min(arrived_at) AS arrived_at FROM progress GROUP BY watermark
)
SELECT a.key, a.deadline, m.arrived_at AS written_at,
       (epoch_us(m.arrived_at) - epoch_us(a.deadline)) / 1e6 AS latency_s
FROM alerts a ASOF LEFT JOIN marks m ON a.deadline <= m.watermark
