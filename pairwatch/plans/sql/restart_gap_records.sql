-- Messages when no processor ran, with the launch that last started before them.
WITH messages AS (
  SELECT partition_id, record_offset, any_value(key) AS key, any_value(record_ts) AS ts
  FROM topic_records
  WHERE key IS NOT NULL AND value IS NOT NULL
  GROUP BY partition_id, record_offset
)
SELECT m.partition_id, m.record_offset, m.key, m.ts,
       (SELECT arg_max(l.launch_id, l.started_at) FROM processor_launches l WHERE l.started_at < m.ts) AS prev_launch_id
FROM messages m
WHERE NOT EXISTS (SELECT 1 FROM processor_launches l
                  WHERE l.started_at < m.ts AND (l.stopped_at IS NULL OR m.ts <= l.stopped_at))
