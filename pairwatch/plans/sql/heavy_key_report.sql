-- Keys holding at least one percent of all messages, with exact counts and shares.
WITH messages AS (
  SELECT partition_id, record_offset, any_value(key) AS key
  FROM topic_records
  WHERE key IS NOT NULL AND value IS NOT NULL
  GROUP BY partition_id, record_offset
), per_key AS (
  SELECT key, count(*) AS n FROM messages GROUP BY key
), total AS (
  SELECT sum(n) AS t FROM per_key
)
SELECT key, n, n / t AS share
FROM per_key, total
WHERE n >= 0.01 * t
