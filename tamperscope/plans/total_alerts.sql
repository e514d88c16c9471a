-- Current alerts per feed with severity.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, regexp_replace(kpi_name, '^\s+|\s+$', '', 'g') AS name,
               row_number() OVER (PARTITION BY feed, batch_id, regexp_replace(kpi_name, '^\s+|\s+$', '', 'g')
                                  ORDER BY computed_at DESC, row_key DESC) AS rn
        FROM kpi_history WHERE computed_at <= TIMESTAMPTZ '2025-03-31 00:00:00+00'
    ) WHERE rn = 1
),
counts AS (SELECT feed, count(*) FILTER (WHERE is_anomaly) AS alerts FROM current GROUP BY feed)
SELECT feed, alerts, CASE WHEN alerts >= 15 THEN 'red' WHEN alerts >= 5 THEN 'orange' ELSE 'green' END AS severity
FROM counts
