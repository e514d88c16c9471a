-- Current drift rows of the last day.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, regexp_replace(kpi_name, '^\s+|\s+$', '', 'g') AS name,
               row_number() OVER (PARTITION BY feed, batch_id, regexp_replace(kpi_name, '^\s+|\s+$', '', 'g')
                                  ORDER BY computed_at DESC, row_key DESC) AS rn
        FROM kpi_history WHERE computed_at <= TIMESTAMPTZ '2025-03-31 00:00:00+00'
    ) WHERE rn = 1
)
SELECT feed, batch_id, CASE name WHEN 'drift_price' THEN 'price' ELSE 'quantity' END AS field,
       computed_at AS ts, CASE WHEN isnan(kpi_value) THEN NULL ELSE kpi_value END AS value
FROM current
WHERE name IN ('drift_price', 'drift_quantity')
  AND computed_at > TIMESTAMPTZ '2025-03-30 00:00:00+00'
