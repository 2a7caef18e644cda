-- Rows, records, offsets, times and keys per partition.
WITH records AS (
  SELECT partition_id, record_offset, any_value(record_ts) AS record_ts,
         any_value(timestamp_type) AS timestamp_type, any_value(topic) AS topic,
         any_value(key) AS key, any_value(value) AS value
  FROM topic_records GROUP BY partition_id, record_offset
), raw AS (
  SELECT partition_id, count(*) AS n_rows FROM topic_records GROUP BY partition_id
)
SELECT r.partition_id, raw.n_rows, count(*) AS n_records, min(record_offset) AS min_offset,
       max(record_offset) AS max_offset, min(record_ts) AS min_ts, max(record_ts) AS max_ts,
       count(*) FILTER (WHERE key IS NULL) AS n_null_keys, count(DISTINCT key) AS n_keys
FROM records r JOIN raw USING (partition_id) GROUP BY r.partition_id, raw.n_rows
