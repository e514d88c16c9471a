-- Micro-batches run more than once, and whether their offsets agree.
SELECT feed, batch_id, count(*) AS records, count(DISTINCT run_id) AS runs,
       min(trigger_at) AS first_trigger_at, max(trigger_at) AS last_trigger_at,
       (count(DISTINCT coalesce(CAST(start_offset AS VARCHAR), 'null')) = 1
        AND count(DISTINCT coalesce(CAST(end_offset AS VARCHAR), 'null')) = 1) AS same_offsets
FROM stream_progress GROUP BY feed, batch_id HAVING count(*) > 1
