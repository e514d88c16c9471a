-- Alerting windows per KPI name.
SELECT kpi_name, count(*) AS alerts FROM (
WITH rows AS (
    SELECT make_timestamp(epoch_us(event_time) - epoch_us(event_time) % 3600000000) AS window_start,
           CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
           CAST(quantity AS DOUBLE) AS quantity
    FROM tx_archive
),
stats AS (
    SELECT window_start, count(*) AS n,
           coalesce(avg(price), 0) AS mean_p, coalesce(stddev_samp(price), 0) AS sd_p, max(price) AS max_p,
           coalesce(avg(quantity), 0) AS mean_q, coalesce(stddev_samp(quantity), 0) AS sd_q, max(quantity) AS max_q
    FROM rows GROUP BY window_start
),
guarded AS (
    SELECT *,
           n > 5 AND sd_p > 1e-12 * greatest(1, abs(mean_p)) AS ok_p,
           n > 5 AND sd_q > 1e-12 * greatest(1, abs(mean_q)) AS ok_q
    FROM stats
),
outliers AS (
    SELECT r.window_start,
           count(*) FILTER (WHERE g.ok_p AND r.price IS NOT NULL
                            AND round(abs(r.price - g.mean_p) / g.sd_p, 9) > 2.5) AS out_p,
           count(*) FILTER (WHERE g.ok_q AND r.quantity IS NOT NULL
                            AND round(abs(r.quantity - g.mean_q) / g.sd_q, 9) > 2.5) AS out_q
    FROM rows r JOIN guarded g USING (window_start)
    GROUP BY r.window_start
),
hist AS (
    SELECT g.*, o.out_p, o.out_q,
           avg(mean_p) OVER h AS h_avg_p, stddev_pop(mean_p) OVER h AS h_sd_p, count(mean_p) OVER h AS h_n_p,
           avg(mean_q) OVER h AS h_avg_q, stddev_pop(mean_q) OVER h AS h_sd_q, count(mean_q) OVER h AS h_n_q
    FROM guarded g JOIN outliers o USING (window_start)
    WINDOW h AS (ORDER BY window_start ROWS BETWEEN 19 PRECEDING AND 1 PRECEDING)
),
wide AS (
    SELECT window_start, n,
           CASE WHEN ok_p THEN abs(max_p - mean_p) / sd_p ELSE 0 END AS zscore_max_price,
           CASE WHEN ok_q THEN abs(max_q - mean_q) / sd_q ELSE 0 END AS zscore_max_quantity,
           (out_p + out_q) / (2.0 * n) AS anomaly_rate,
           CASE WHEN h_n_p >= 2 AND h_sd_p > 1e-12 * greatest(1, abs(h_avg_p))
                THEN abs(mean_p - h_avg_p) / h_sd_p ELSE 0 END AS drift_price,
           CASE WHEN h_n_q >= 2 AND h_sd_q > 1e-12 * greatest(1, abs(h_avg_q))
                THEN abs(mean_q - h_avg_q) / h_sd_q ELSE 0 END AS drift_quantity
    FROM hist
),
long AS (
    SELECT window_start, 'zscore_max_price' AS kpi_name, zscore_max_price AS kpi_value, 2.5 AS threshold FROM wide
    UNION ALL SELECT window_start, 'zscore_max_quantity', zscore_max_quantity, 2.5 FROM wide
    UNION ALL SELECT window_start, 'anomaly_rate', anomaly_rate, 0.20 FROM wide
    UNION ALL SELECT window_start, 'drift_price', drift_price, 3.0 FROM wide
    UNION ALL SELECT window_start, 'drift_quantity', drift_quantity, 3.0 FROM wide
    UNION ALL SELECT window_start, 'data_volume', CAST(n AS DOUBLE), 0.0 FROM wide
)
SELECT window_start,
       window_start + INTERVAL 1 HOUR AS window_end,
       kpi_name,
       CAST(kpi_value AS DOUBLE) AS kpi_value,
       CAST(threshold AS DOUBLE) AS threshold,
       CASE WHEN kpi_name = 'data_volume' THEN false ELSE round(kpi_value, 9) > threshold END AS is_anomaly
FROM long
) WHERE is_anomaly GROUP BY kpi_name
