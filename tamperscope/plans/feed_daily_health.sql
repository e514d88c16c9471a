-- Daily health per feed.
WITH marked AS (
    SELECT *, row_number() OVER (PARTITION BY feed, batch_id ORDER BY trigger_at, progress_id) = 1 AS is_first
    FROM stream_progress
),
daily AS (
    SELECT feed, CAST(trigger_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS triggers,
           count(*) FILTER (WHERE NOT is_first) AS replays,
           count(*) FILTER (WHERE is_first AND num_input_rows > 0) AS batches,
           coalesce(sum(num_input_rows) FILTER (WHERE is_first), 0) AS input_rows,
           avg(add_batch_ms / 1000.0) AS mean_batch_seconds
    FROM marked GROUP BY 1, 2
),
current AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY feed, batch_id, regexp_replace(kpi_name, '^\s+|\s+$', '', 'g')
                                     ORDER BY computed_at DESC, row_key DESC) AS rn
        FROM kpi_history) WHERE rn = 1
),
alerts AS (
    SELECT feed, CAST(computed_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS alerts
    FROM current WHERE is_anomaly GROUP BY 1, 2
)
SELECT d.*, coalesce(a.alerts, 0) AS alerts FROM daily d LEFT JOIN alerts a USING (feed, day)
