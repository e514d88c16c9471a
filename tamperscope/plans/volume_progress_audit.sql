-- Current volume KPIs that disagree with the first run's input row count.
WITH first AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY feed, batch_id ORDER BY trigger_at, progress_id) AS rn
        FROM stream_progress) WHERE rn = 1
),
current AS (
    SELECT * FROM (
        SELECT *, regexp_replace(kpi_name, '^\s+|\s+$', '', 'g') AS name,
               row_number() OVER (PARTITION BY feed, batch_id, regexp_replace(kpi_name, '^\s+|\s+$', '', 'g')
                                  ORDER BY computed_at DESC, row_key DESC) AS rn
        FROM kpi_history) WHERE rn = 1 AND name = 'data_volume'
)
SELECT c.feed, c.batch_id, c.kpi_value AS volume, f.num_input_rows
FROM current c LEFT JOIN first f USING (feed, batch_id)
WHERE f.num_input_rows IS NULL OR c.kpi_value <> CAST(f.num_input_rows AS DOUBLE)
