-- Every record once with its value split into id, creation time and content.
WITH records AS (
  SELECT partition_id, record_offset, any_value(record_ts) AS record_ts,
         any_value(timestamp_type) AS timestamp_type, any_value(topic) AS topic,
         any_value(key) AS key, any_value(value) AS value
  FROM topic_records GROUP BY partition_id, record_offset
), decoded AS (
  SELECT *,
         CASE WHEN value IS NULL THEN NULL WHEN strpos(value, ',') = 0 THEN value
              ELSE substr(value, 1, strpos(value, ',') - 1) END AS id,
         CASE WHEN strpos(value, ',') = 0 THEN NULL
              ELSE split_part(substr(value, strpos(value, ',') + 1), ',', 1) END AS time_text,
         CASE WHEN len(value) - len(replace(value, ',', '')) >= 2
              THEN substr(value, strpos(value, ',') + strpos(substr(value, strpos(value, ',') + 1), ',') + 1)
              END AS content
  FROM records
), parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(time_text, '-?[0-9]{1,18}')
                   AND TRY_CAST(time_text AS HUGEINT) BETWEEN -62135596800000 AND 253402300799999
              THEN timezone('UTC', epoch_ms(TRY_CAST(time_text AS BIGINT))) END AS created_at
  FROM decoded
)
SELECT partition_id, record_offset, key, record_ts AS ts, id, created_at, content FROM parsed
