-- Per UTC day: messages and messages when no processor ran.
WITH messages AS (
  SELECT partition_id, record_offset, any_value(key) AS key, any_value(record_ts) AS ts
  FROM topic_records
  WHERE key IS NOT NULL AND value IS NOT NULL
  GROUP BY partition_id, record_offset
), flagged AS (
  SELECT m.ts, EXISTS (SELECT 1 FROM processor_launches l
                       WHERE l.started_at < m.ts AND (l.stopped_at IS NULL OR m.ts <= l.stopped_at)) AS covered
  FROM messages m
)
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS n_messages,
       count(*) FILTER (WHERE NOT covered) AS n_uncovered,
       (count(*) - count(*) FILTER (WHERE NOT covered)) / count(*) AS covered_share
FROM flagged GROUP BY 1
