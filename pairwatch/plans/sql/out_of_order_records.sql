-- Records behind the latest time of an earlier offset in their partition.
WITH records AS (
  SELECT partition_id, record_offset, any_value(record_ts) AS record_ts,
         any_value(timestamp_type) AS timestamp_type, any_value(topic) AS topic,
         any_value(key) AS key, any_value(value) AS value
  FROM topic_records GROUP BY partition_id, record_offset
), runmax AS (
  SELECT partition_id, record_offset, record_ts,
         max(record_ts) OVER (PARTITION BY partition_id ORDER BY record_offset
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM records
)
SELECT partition_id, record_offset, record_ts,
       CAST((epoch_us(prev_max) - epoch_us(record_ts)) / 1000 AS BIGINT) AS behind_ms
FROM runmax WHERE record_ts < prev_max
