-- Distinct records that repeat key, value and record time.
WITH records AS (
  SELECT partition_id, record_offset, any_value(record_ts) AS record_ts,
         any_value(timestamp_type) AS timestamp_type, any_value(topic) AS topic,
         any_value(key) AS key, any_value(value) AS value
  FROM topic_records GROUP BY partition_id, record_offset
)
SELECT key, value, record_ts, count(*) AS n_records, min(record_offset) AS min_offset,
       max(record_offset) AS max_offset, count(DISTINCT partition_id) AS n_partitions
FROM records WHERE key IS NOT NULL AND value IS NOT NULL
GROUP BY key, value, record_ts HAVING count(*) >= 2
