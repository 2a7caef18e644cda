-- Broken plan lines and plan delays outside [0, 120000) ms.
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
)
SELECT l.run_id, l.line_no,
       CASE WHEN p.run_id IS NULL THEN 'unparsed' ELSE 'delay_range' END AS reason, l.line
FROM lines l LEFT JOIN plans p USING (run_id, line_no)
WHERE starts_with(l.line, 'Will send') AND (p.run_id IS NULL OR p.delay_ms < 0 OR p.delay_ms >= 120000)
