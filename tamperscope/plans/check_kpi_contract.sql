-- Stored KPI rows failing the KPI table rules.
SELECT row_key, reason AS reject_reason FROM (
    SELECT row_key, CASE
        WHEN computed_at IS NULL OR kpi_name IS NULL OR kpi_value IS NULL THEN 'missing_field'
        WHEN length(kpi_name) > 100 THEN 'too_long'
        WHEN isnan(kpi_value) OR isinf(kpi_value) THEN 'non_finite_value' END AS reason
    FROM kpi_history) WHERE reason IS NOT NULL
