-- Runs of consecutive empty triggers per feed.
WITH ordered AS (
    SELECT *, lag(trigger_at) OVER w AS before_at, lead(trigger_at) OVER w AS after_at,
           row_number() OVER w - row_number() OVER (
               PARTITION BY feed, coalesce(num_input_rows = 0, false) ORDER BY trigger_at, progress_id) AS run
    FROM stream_progress
    WINDOW w AS (PARTITION BY feed ORDER BY trigger_at, progress_id)
),
runs AS (
    SELECT feed, arg_min(progress_id, (trigger_at, progress_id)) AS first_empty_id, count(*) AS empty_triggers,
           arg_min_null(before_at, (trigger_at, progress_id)) AS last_data_at,
           arg_max_null(after_at, (trigger_at, progress_id)) AS data_again_at
    FROM ordered WHERE num_input_rows = 0 GROUP BY feed, run
)
SELECT *, (epoch_us(data_again_at) - epoch_us(last_data_at)) / 1e6 AS silent_seconds FROM runs
