-- Runs of consecutive alerting batches per feed and KPI.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, regexp_replace(kpi_name, '^\s+|\s+$', '', 'g') AS name,
               row_number() OVER (PARTITION BY feed, batch_id, regexp_replace(kpi_name, '^\s+|\s+$', '', 'g')
                                  ORDER BY computed_at DESC, row_key DESC) AS rn
        FROM kpi_history
    ) WHERE rn = 1
),
numbered AS (
    SELECT *, coalesce(is_anomaly, false) AS alert,
           row_number() OVER (PARTITION BY feed, name ORDER BY batch_id)
           - row_number() OVER (PARTITION BY feed, name, coalesce(is_anomaly, false) ORDER BY batch_id) AS run
    FROM current
)
SELECT feed, name AS kpi_name, min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id,
       count(*) AS batches, arg_min(computed_at, batch_id) AS start_at, arg_max(computed_at, batch_id) AS end_at
FROM numbered WHERE alert GROUP BY feed, name, run
