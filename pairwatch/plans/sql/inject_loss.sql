-- Messages kept after withholding all but the first message of a seeded third of the keys (seed 42).
WITH messages AS (
  SELECT DISTINCT partition_id, record_offset, key, value, record_ts AS ts
  FROM topic_records WHERE key IS NOT NULL AND value IS NOT NULL
), drawn AS (
  SELECT *, CAST(('0x' || substr(md5('42:' || key), 1, 8)) AS BIGINT) / 4294967296.0 < 1.0 / 3.0 AS lost,
         row_number() OVER (PARTITION BY key ORDER BY ts, partition_id, record_offset) AS n
  FROM messages
)
SELECT partition_id, record_offset, key, value, ts AS record_ts FROM drawn WHERE NOT lost OR n = 1
