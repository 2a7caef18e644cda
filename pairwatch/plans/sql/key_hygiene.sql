-- Records and distinct keys per key form.
WITH records AS (
  SELECT partition_id, record_offset, any_value(record_ts) AS record_ts,
         any_value(timestamp_type) AS timestamp_type, any_value(topic) AS topic,
         any_value(key) AS key, any_value(value) AS value
  FROM topic_records GROUP BY partition_id, record_offset
), classed AS (
  SELECT key,
    CASE WHEN key IS NULL THEN 'null'
         WHEN key = '' THEN 'empty'
         WHEN regexp_full_match(key, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}') THEN 'uuid'
         WHEN regexp_full_match(trim(key, E' \t\r\n'), '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}') THEN 'padded'
         WHEN regexp_full_match(translate(key, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}') THEN 'upper'
         ELSE 'other' END AS key_class
  FROM records
)
SELECT key_class, count(*) AS n_records, count(DISTINCT key) AS n_keys FROM classed GROUP BY key_class
