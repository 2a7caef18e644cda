-- Keys with several messages by their deadline that are all the same message.
WITH messages AS (
  SELECT partition_id, record_offset, any_value(key) AS key, any_value(value) AS value,
         any_value(record_ts) AS ts
  FROM topic_records
  WHERE key IS NOT NULL AND value IS NOT NULL
  GROUP BY partition_id, record_offset
), seen AS (
  SELECT *, min(ts) OVER (PARTITION BY key) AS first_ts FROM messages
)
SELECT key, first_ts, first_ts + INTERVAL 300 SECOND AS deadline, count(*) AS n_due, min(value) AS value
FROM seen
WHERE ts <= first_ts + INTERVAL 300 SECOND
GROUP BY key, first_ts
HAVING count(*) > 1 AND count(DISTINCT value) = 1
