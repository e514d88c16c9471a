-- Stored alerting KPI rows of 2025-03-10 (UTC).
SELECT * FROM kpi_history
WHERE computed_at >= TIMESTAMPTZ '2025-03-10 00:00:00+00' AND computed_at < TIMESTAMPTZ '2025-03-11 00:00:00+00'
  AND is_anomaly
