-- Runs of missing offsets between present ones, per partition.
WITH offs AS (
  SELECT DISTINCT partition_id, record_offset FROM topic_records
), prev AS (
  SELECT partition_id, record_offset,
         lag(record_offset) OVER (PARTITION BY partition_id ORDER BY record_offset) AS prev_offset
  FROM offs
)
SELECT partition_id, prev_offset + 1 AS gap_start, record_offset - 1 AS gap_end,
       record_offset - prev_offset - 1 AS n_missing
FROM prev WHERE record_offset - prev_offset > 1
