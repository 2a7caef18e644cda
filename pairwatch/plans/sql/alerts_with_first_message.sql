-- Each alert with its key's first message, decoded.
WITH messages AS (
  SELECT partition_id, record_offset, any_value(key) AS key, any_value(value) AS value,
         any_value(record_ts) AS ts
  FROM topic_records
  WHERE key IS NOT NULL AND value IS NOT NULL
  GROUP BY partition_id, record_offset
), seen AS (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY ts, partition_id, record_offset) AS n,
         min(ts) OVER (PARTITION BY key) AS first_ts
  FROM messages
), facts AS (
  SELECT key, first_ts, count(*) FILTER (WHERE ts <= first_ts + INTERVAL 300 SECOND) AS n_due
  FROM seen GROUP BY key, first_ts
), firsts AS (
  SELECT key, partition_id, record_offset, value,
         CASE WHEN strpos(value, ',') = 0 THEN NULL
              ELSE split_part(substr(value, strpos(value, ',') + 1), ',', 1) END AS time_text,
         CASE WHEN len(value) - len(replace(value, ',', '')) >= 2
              THEN substr(value, strpos(value, ',') + strpos(substr(value, strpos(value, ',') + 1), ',') + 1)
              END AS content
  FROM seen WHERE n = 1
)
SELECT f.key, f.first_ts, f.first_ts + INTERVAL 300 SECOND AS deadline, m.partition_id, m.record_offset,
       m.value AS first_value,
       CASE WHEN regexp_full_match(m.time_text, '-?[0-9]{1,18}')
                 AND TRY_CAST(m.time_text AS HUGEINT) BETWEEN -62135596800000 AND 253402300799999
            THEN timezone('UTC', epoch_ms(TRY_CAST(m.time_text AS BIGINT))) END AS first_created_at,
       m.content AS first_content
FROM facts f JOIN firsts m USING (key) WHERE f.n_due = 1
