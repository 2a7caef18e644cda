-- The record table: one row per (topic, partition, offset), null keys and values kept.
SELECT DISTINCT partition_id, record_offset, record_ts, timestamp_type, topic, key, value FROM topic_records
