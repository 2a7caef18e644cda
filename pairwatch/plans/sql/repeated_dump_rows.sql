-- Record identities loaded more than once.
SELECT partition_id, record_offset, count(*) AS n_rows FROM topic_records
GROUP BY partition_id, record_offset HAVING count(*) >= 2
