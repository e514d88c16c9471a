-- Alert flag recomputed from value and threshold.
WITH named AS (
    SELECT *, regexp_replace(kpi_name, '^\s+|\s+$', '', 'g') AS name FROM kpi_history
),
thresholds AS (
    SELECT *, coalesce(threshold, CASE name
        WHEN 'zscore_max_price' THEN 2.5 WHEN 'zscore_max_quantity' THEN 2.5
        WHEN 'anomaly_rate' THEN 0.20 WHEN 'drift_price' THEN 3.0
        WHEN 'drift_quantity' THEN 3.0 WHEN 'data_volume' THEN 0.0 END) AS thr
    FROM named
),
flagged AS (
    SELECT *, CASE WHEN name = 'data_volume' OR isnan(kpi_value) OR thr IS NULL OR kpi_value IS NULL THEN false
                   ELSE round(kpi_value, 9) > thr END AS expected
    FROM thresholds
)
SELECT row_key, CAST(thr AS DOUBLE) AS threshold, expected AS is_anomaly FROM flagged
