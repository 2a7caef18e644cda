-- Each planned id's intended loss against its observed verdict.
WITH lines AS (
  SELECT DISTINCT run_id, line_no, collected_at,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line
  FROM producer_log
), plans AS (
  SELECT run_id, line_no,
         CAST(CASE WHEN regexp_extract(line, '^Will send (1st|2nd)', 1) = '1st' THEN 1 ELSE 2 END AS INTEGER) AS ordinal,
         regexp_extract(line, '^Will send (1st|2nd) message of Id=([^ ]+) / State=([0-9]) after ([0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?) milliseconds\.$', 2) AS id,
         CAST(regexp_extract(line, '^Will send (1st|2nd) message of Id=([^ ]+) / State=([0-9]) after ([0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?) milliseconds\.$', 3) AS INTEGER) AS state,
         CAST(regexp_extract(line, '^Will send (1st|2nd) message of Id=([^ ]+) / State=([0-9]) after ([0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?) milliseconds\.$', 4) AS DOUBLE) AS delay_ms,
         collected_at
  FROM lines
  WHERE regexp_full_match(line, 'Will send (1st|2nd) message of Id=([^ ]+) / State=([0-9]) after ([0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?) milliseconds\.')
), messages AS (
  SELECT partition_id, record_offset, any_value(key) AS key, any_value(record_ts) AS ts
  FROM topic_records
  WHERE key IS NOT NULL AND value IS NOT NULL
  GROUP BY partition_id, record_offset
), seen AS (
  SELECT *, min(ts) OVER (PARTITION BY key) AS first_ts,
         row_number() OVER (PARTITION BY key ORDER BY ts, partition_id, record_offset) AS n
  FROM messages
), verdicts AS (
  SELECT key, first_ts, min(ts) FILTER (WHERE n = 2) AS second_ts,
         CASE WHEN count(*) FILTER (WHERE ts <= first_ts + INTERVAL 300 SECOND) = 1 THEN 'alert' ELSE 'complete' END AS status
  FROM seen GROUP BY key, first_ts
), planned AS (
  SELECT id, CASE WHEN bool_or(state = 2) THEN 'lost' ELSE 'paired' END AS planned FROM plans GROUP BY id
)
SELECT p.id, p.planned, coalesce(v.status, 'missing') AS observed,
       CASE WHEN v.status IS NULL THEN 'never_seen'
            WHEN p.planned = 'lost' AND v.status = 'alert' THEN 'expected'
            WHEN p.planned = 'paired' AND v.status = 'complete' THEN 'expected'
            WHEN p.planned = 'paired' THEN 'false_alert'
            ELSE 'unexpected_pair' END AS outcome
FROM planned p LEFT JOIN verdicts v ON v.key = p.id
