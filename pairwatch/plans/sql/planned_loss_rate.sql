-- Share of planned ids meant to be lost, per UTC day of collection.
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
), firsts AS (
  SELECT run_id, id, arg_min(state, line_no) AS state, arg_min(collected_at, line_no) AS collected_at
  FROM plans WHERE ordinal = 1 GROUP BY run_id, id
)
SELECT CAST(timezone('UTC', collected_at) AS DATE) AS day, count(*) AS n_ids,
       count(*) FILTER (WHERE state = 2) AS n_lost,
       count(*) FILTER (WHERE state = 2) / count(*) AS loss_rate
FROM firsts GROUP BY 1
