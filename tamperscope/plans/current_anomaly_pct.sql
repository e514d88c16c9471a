-- Latest current anomaly rate per feed, in percent, with severity.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, regexp_replace(kpi_name, '^\s+|\s+$', '', 'g') AS name,
               row_number() OVER (PARTITION BY feed, batch_id, regexp_replace(kpi_name, '^\s+|\s+$', '', 'g')
                                  ORDER BY computed_at DESC, row_key DESC) AS rn
        FROM kpi_history WHERE computed_at <= TIMESTAMPTZ '2025-03-31 00:00:00+00'
    ) WHERE rn = 1
),
last AS (
    SELECT feed, batch_id, CASE WHEN isnan(kpi_value) THEN NULL ELSE kpi_value * 100 END AS anomaly_pct,
           row_number() OVER (PARTITION BY feed ORDER BY batch_id DESC) AS rn
    FROM current WHERE name = 'anomaly_rate'
)
SELECT feed, batch_id, anomaly_pct,
       CASE WHEN anomaly_pct IS NULL THEN NULL WHEN anomaly_pct >= 20 THEN 'red'
            WHEN anomaly_pct >= 10 THEN 'yellow' ELSE 'green' END AS severity
FROM last WHERE rn = 1
