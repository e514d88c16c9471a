-- Batches and input rows per feed and hour, first run of each batch only.
WITH first AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY feed, batch_id ORDER BY trigger_at, progress_id) AS rn
        FROM stream_progress) WHERE rn = 1
)
SELECT feed, make_timestamp(epoch_us(trigger_at) - epoch_us(trigger_at) % 3600000000) AS hour_start,
       count(*) FILTER (WHERE num_input_rows > 0) AS batches, sum(num_input_rows) AS input_rows,
       sum(num_input_rows) / 3600.0 AS rows_per_second
FROM first GROUP BY 1, 2
