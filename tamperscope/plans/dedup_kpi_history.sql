-- Latest write per feed, batch and trimmed KPI name.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, regexp_replace(kpi_name, '^\s+|\s+$', '', 'g') AS name,
               row_number() OVER (PARTITION BY feed, batch_id, regexp_replace(kpi_name, '^\s+|\s+$', '', 'g')
                                  ORDER BY computed_at DESC, row_key DESC) AS rn
        FROM kpi_history
    ) WHERE rn = 1
)
SELECT row_key, feed, batch_id, computed_at, kpi_name, kpi_value, threshold, is_anomaly FROM current
