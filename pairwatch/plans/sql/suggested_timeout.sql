-- The shortest whole-second timeout met by 99% of follow-ups.
WITH messages AS (
  SELECT partition_id, record_offset, any_value(key) AS key, any_value(record_ts) AS ts
  FROM topic_records
  WHERE key IS NOT NULL AND value IS NOT NULL
  GROUP BY partition_id, record_offset
), gaps AS (
  SELECT key, epoch_us(min(ts) FILTER (WHERE n = 2)) - epoch_us(min(ts)) AS gap_us
  FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY ts, partition_id, record_offset) AS n FROM messages)
  GROUP BY key HAVING count(*) >= 2
), hist AS (
  SELECT CAST(ceil(gap_us / 1000000) AS BIGINT) AS s, count(*) AS c FROM gaps GROUP BY 1
), cum AS (
  SELECT s, sum(c) OVER (ORDER BY s) AS cum, sum(c) OVER () AS k FROM hist
)
SELECT coalesce(max(k), 0) AS n_keys, min(s) FILTER (WHERE cum >= k * 0.99) AS timeout_s FROM cum
