-- Volume of the latest current batch per feed.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, regexp_replace(kpi_name, '^\s+|\s+$', '', 'g') AS name,
               row_number() OVER (PARTITION BY feed, batch_id, regexp_replace(kpi_name, '^\s+|\s+$', '', 'g')
                                  ORDER BY computed_at DESC, row_key DESC) AS rn
        FROM kpi_history WHERE computed_at <= TIMESTAMPTZ '2025-03-31 00:00:00+00'
    ) WHERE rn = 1
)
SELECT feed, batch_id, kpi_value AS volume FROM (
    SELECT *, row_number() OVER (PARTITION BY feed ORDER BY batch_id DESC) AS rn
    FROM current WHERE name = 'data_volume') WHERE rn = 1
