-- Keys per ten-second bucket of the gap between first and second message.
WITH messages AS (
  SELECT partition_id, record_offset, any_value(key) AS key, any_value(record_ts) AS ts
  FROM topic_records
  WHERE key IS NOT NULL AND value IS NOT NULL
  GROUP BY partition_id, record_offset
), gaps AS (
  SELECT key, epoch_us(min(ts) FILTER (WHERE n = 2)) - epoch_us(min(ts)) AS gap_us
  FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY ts, partition_id, record_offset) AS n FROM messages)
  GROUP BY key HAVING count(*) >= 2
)
SELECT CAST(floor(gap_us / 10000000) * 10 AS BIGINT) AS bucket_s, count(*) AS n_keys FROM gaps GROUP BY 1
