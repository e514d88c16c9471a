-- Current alerts per feed and KPI name with severity.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, regexp_replace(kpi_name, '^\s+|\s+$', '', 'g') AS name,
               row_number() OVER (PARTITION BY feed, batch_id, regexp_replace(kpi_name, '^\s+|\s+$', '', 'g')
                                  ORDER BY computed_at DESC, row_key DESC) AS rn
        FROM kpi_history WHERE computed_at <= TIMESTAMPTZ '2025-03-31 00:00:00+00'
    ) WHERE rn = 1
)
SELECT feed, name AS kpi_name, count(*) AS alerts,
       CASE WHEN count(*) >= 10 THEN 'red' WHEN count(*) >= 3 THEN 'orange' ELSE 'green' END AS severity
FROM current WHERE is_anomaly GROUP BY feed, name
