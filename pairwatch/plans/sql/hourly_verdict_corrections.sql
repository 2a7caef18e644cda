-- Published verdicts that a later hourly load changed: every key's status is computed anew
-- for each hour in which it could have changed, and for the hour before.
WITH arrivals AS (
  SELECT DISTINCT partition_id, record_offset, arrived_at FROM record_arrivals
), messages AS (
  SELECT t.key, t.ts, coalesce(a.arrived_at, t.ts) AS arrived_at
  FROM (SELECT partition_id, record_offset, any_value(key) AS key, any_value(record_ts) AS ts
        FROM topic_records WHERE key IS NOT NULL AND value IS NOT NULL
        GROUP BY partition_id, record_offset) t
  LEFT JOIN arrivals a USING (partition_id, record_offset)
), ends AS (
  SELECT DISTINCT key, h + to_hours(i) AS load_end
  FROM (SELECT key, unnest([date_trunc('hour', ts), date_trunc('hour', arrived_at)]) AS h FROM messages), range(0, 3) r(i)
  WHERE h + to_hours(i) <= (SELECT date_trunc('hour', max(arrived_at)) + INTERVAL 1 HOUR FROM messages)
), views AS (
  SELECT key, load_end, load_end - to_hours(back) AS as_of, back FROM ends, range(0, 2) r(back)
), seen AS (
  SELECT v.*, m.ts, min(m.ts) OVER (PARTITION BY v.key, v.load_end, v.back) + INTERVAL 300 SECOND AS deadline
  FROM views v JOIN messages m ON m.key = v.key AND m.arrived_at < v.as_of AND m.ts <= v.as_of
), statuses AS (
  SELECT key, load_end, back, deadline,
         CASE WHEN deadline > as_of THEN 'pending' WHEN count(*) FILTER (WHERE ts <= deadline) = 1 THEN 'alert'
              ELSE 'complete' END AS status
  FROM seen GROUP BY key, load_end, back, deadline, as_of
)
SELECT n.key, n.load_end - INTERVAL 1 HOUR AS load_hour, o.status AS old_status, n.status AS new_status,
       n.deadline - INTERVAL 300 SECOND AS first_ts, n.deadline
FROM statuses n JOIN statuses o USING (key, load_end)
WHERE n.back = 0 AND o.back = 1 AND o.status <> 'pending' AND o.status <> n.status
