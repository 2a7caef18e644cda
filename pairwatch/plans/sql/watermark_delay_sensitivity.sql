-- Messages dropped and alerts falsified or missed, for watermark delays of 0 to 14400 seconds.
WITH arrivals AS (
  SELECT DISTINCT partition_id, record_offset, arrived_at FROM record_arrivals
), messages AS (
  SELECT t.key, t.ts, coalesce(a.arrived_at, t.ts) AS arrived_at
  FROM (SELECT partition_id, record_offset, any_value(key) AS key, any_value(record_ts) AS ts
        FROM topic_records WHERE key IS NOT NULL AND value IS NOT NULL
        GROUP BY partition_id, record_offset) t
  LEFT JOIN arrivals a USING (partition_id, record_offset)
), progress AS (
  SELECT arrived_at, max(max(ts)) OVER (ORDER BY arrived_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM messages GROUP BY arrived_at
), delays AS (
  SELECT CAST(unnest([0, 60, 300, 900, 3600, 10800, 14400]) AS INTEGER) AS delay_s
), marked AS (
  SELECT delay_s, key, ts, coalesce(ts <= latest - to_seconds(delay_s), false) AS dropped
  FROM messages JOIN progress USING (arrived_at), delays
), firsts AS (
  SELECT *, min(ts) OVER (PARTITION BY key, delay_s) AS first_ts,
         min(ts) FILTER (WHERE NOT dropped) OVER (PARTITION BY key, delay_s) AS first_kept
  FROM marked
), due AS (
  SELECT delay_s, key, count(*) FILTER (WHERE dropped) AS dropped,
         count(*) FILTER (WHERE ts <= first_ts + INTERVAL 300 SECOND) AS n_true,
         count(*) FILTER (WHERE NOT dropped AND ts <= first_kept + INTERVAL 300 SECOND) AS n_seen
  FROM firsts GROUP BY delay_s, key
)
SELECT delay_s, CAST(sum(dropped) AS BIGINT) AS n_dropped, count(*) FILTER (WHERE n_seen = 1) AS n_alert,
       count(*) FILTER (WHERE n_seen = 1 AND n_true > 1) AS n_false,
       count(*) FILTER (WHERE n_seen <> 1 AND n_true = 1) AS n_missed
FROM due GROUP BY delay_s
