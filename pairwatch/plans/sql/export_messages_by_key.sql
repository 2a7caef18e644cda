-- The messages written, unchanged.
SELECT DISTINCT partition_id, record_offset, key, value, record_ts
FROM topic_records WHERE key IS NOT NULL AND value IS NOT NULL
