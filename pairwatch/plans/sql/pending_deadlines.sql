-- Keys awaiting their verdict when the last new key appeared; only messages up to then count.
WITH messages AS (
  SELECT partition_id, record_offset, any_value(key) AS key, any_value(value) AS value,
         any_value(record_ts) AS ts
  FROM topic_records
  WHERE key IS NOT NULL AND value IS NOT NULL
  GROUP BY partition_id, record_offset
), as_of AS (
  SELECT max(first_ts) AS as_of FROM (SELECT min(ts) AS first_ts FROM messages GROUP BY key)
), seen AS (
  SELECT m.key, m.ts, min(m.ts) OVER (PARTITION BY m.key) AS first_ts
  FROM messages m, as_of a WHERE m.ts <= a.as_of
)
SELECT key, first_ts, first_ts + INTERVAL 300 SECOND AS deadline, count(*) AS n_total
FROM seen, as_of a
GROUP BY key, first_ts, a.as_of
HAVING first_ts + INTERVAL 300 SECOND > a.as_of
