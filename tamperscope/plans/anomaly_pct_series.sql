-- Current anomaly-rate rows of the last day, in percent, with severity.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, regexp_replace(kpi_name, '^\s+|\s+$', '', 'g') AS name,
               row_number() OVER (PARTITION BY feed, batch_id, regexp_replace(kpi_name, '^\s+|\s+$', '', 'g')
                                  ORDER BY computed_at DESC, row_key DESC) AS rn
        FROM kpi_history WHERE computed_at <= TIMESTAMPTZ '2025-03-31 00:00:00+00'
    ) WHERE rn = 1
),
rows AS (
    SELECT feed, batch_id, computed_at AS ts,
           CASE WHEN isnan(kpi_value) THEN NULL ELSE kpi_value * 100 END AS pct
    FROM current WHERE name = 'anomaly_rate' AND computed_at > TIMESTAMPTZ '2025-03-30 00:00:00+00'
)
SELECT feed, batch_id, ts, pct,
       CASE WHEN pct IS NULL THEN NULL WHEN pct >= 20 THEN 'red' ELSE 'green' END AS severity
FROM rows
