-- Severity of every stored anomaly-rate row.
SELECT row_key, kpi_value * 100 AS pct,
       CASE WHEN isnan(kpi_value) THEN NULL WHEN kpi_value * 100 >= 20 THEN 'red'
            WHEN kpi_value * 100 >= 10 THEN 'yellow' ELSE 'green' END AS severity
FROM kpi_history WHERE regexp_replace(kpi_name, '^\s+|\s+$', '', 'g') = 'anomaly_rate'
