-- Alerting hours of each KPI when the clean archive suffers one kind of attack.
WITH labelled AS (
    SELECT t.* EXCLUDE (is_poisoned, attack_type, price),
           CASE WHEN isnan(t.price) THEN NULL ELSE t.price END AS price,
           h.u_hit < 0.15 AS is_poisoned,
           s.scenario,
           CASE WHEN h.u_hit < 0.15 THEN s.scenario END AS attack_type,
           h.u_side, h.u_mag, h.u_p1, h.u_p2, h.u_q1, h.u_q2
    FROM (SELECT * FROM tx_archive WHERE NOT is_poisoned) t,
    (VALUES ('none'), ('outlier_injection'), ('gradual_drift'), ('label_flipping'), ('random_noise')) s(scenario),
    LATERAL (SELECT
        (CAST(('0x' || substr(md5('42:' || t.tx_id || ':hit'), 1, 8)) AS BIGINT) + 0.5) / 4294967296.0 AS u_hit,
        (CAST(('0x' || substr(md5('42:' || t.tx_id || ':side'), 1, 8)) AS BIGINT) + 0.5) / 4294967296.0 AS u_side,
        (CAST(('0x' || substr(md5('42:' || t.tx_id || ':mag'), 1, 8)) AS BIGINT) + 0.5) / 4294967296.0 AS u_mag,
        (CAST(('0x' || substr(md5('42:' || t.tx_id || ':p1'), 1, 8)) AS BIGINT) + 0.5) / 4294967296.0 AS u_p1,
        (CAST(('0x' || substr(md5('42:' || t.tx_id || ':p2'), 1, 8)) AS BIGINT) + 0.5) / 4294967296.0 AS u_p2,
        (CAST(('0x' || substr(md5('42:' || t.tx_id || ':q1'), 1, 8)) AS BIGINT) + 0.5) / 4294967296.0 AS u_q1,
        (CAST(('0x' || substr(md5('42:' || t.tx_id || ':q2'), 1, 8)) AS BIGINT) + 0.5) / 4294967296.0 AS u_q2
    ) h
),
counted AS (
    SELECT *, count(*) FILTER (WHERE is_poisoned) OVER (PARTITION BY scenario ORDER BY event_time, tx_id, row_key
                                                        ROWS UNBOUNDED PRECEDING) AS k
    FROM labelled
),
attacked AS (
    SELECT scenario, row_key, event_time, category, k,
           CASE WHEN attack_type = 'outlier_injection' AND u_side < 0.5
                    THEN floor(100 * (5000 + 10000 * u_mag) + 0.5) / 100
                WHEN attack_type = 'gradual_drift' THEN floor(100 * (price + k / 2.0) + 0.5) / 100
                WHEN attack_type = 'random_noise'
                    THEN floor(100 * abs(price + 50 * sqrt(-2 * ln(u_p1)) * cos(2 * pi() * u_p2)) + 0.5) / 100
                ELSE price END AS price,
           CAST(CASE WHEN attack_type = 'outlier_injection' AND u_side >= 0.5 THEN 500 + floor(501 * u_mag)
                WHEN attack_type = 'gradual_drift' THEN quantity + floor(k / 10.0)
                WHEN attack_type = 'random_noise' AND quantity IS NOT NULL
                    THEN greatest(1, quantity + trunc(3 * sqrt(-2 * ln(u_q1)) * cos(2 * pi() * u_q2)))
                ELSE quantity END AS INTEGER) AS quantity
    FROM counted
),
gated AS (
    SELECT * EXCLUDE (price, quantity),
           CASE WHEN price < 0 THEN 0.01 ELSE price END AS price,
           CASE WHEN quantity < 1 THEN 1 ELSE quantity END AS quantity,
           CASE WHEN price > 5000 THEN 'price'
                WHEN category IS NULL
                  OR category NOT IN ('electronics', 'apparel', 'grocery', 'books', 'household')
                THEN 'category' END AS reason
    FROM attacked
),
rows AS (
    SELECT scenario, make_timestamp(epoch_us(event_time) - epoch_us(event_time) % 3600000000) AS window_start,
           CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
           CAST(quantity AS DOUBLE) AS quantity
    FROM gated WHERE reason IS NULL
),
stats AS (
    SELECT scenario, window_start, count(*) AS n,
           coalesce(avg(price), 0) AS mean_p, coalesce(stddev_samp(price), 0) AS sd_p, max(price) AS max_p,
           coalesce(avg(quantity), 0) AS mean_q, coalesce(stddev_samp(quantity), 0) AS sd_q, max(quantity) AS max_q
    FROM rows GROUP BY scenario, window_start
),
guarded AS (
    SELECT *,
           n > 5 AND sd_p > 1e-12 * greatest(1, abs(mean_p)) AS ok_p,
           n > 5 AND sd_q > 1e-12 * greatest(1, abs(mean_q)) AS ok_q
    FROM stats
),
outliers AS (
    SELECT r.scenario, r.window_start,
           count(*) FILTER (WHERE g.ok_p AND r.price IS NOT NULL
                            AND round(abs(r.price - g.mean_p) / g.sd_p, 9) > 2.5) AS out_p,
           count(*) FILTER (WHERE g.ok_q AND r.quantity IS NOT NULL
                            AND round(abs(r.quantity - g.mean_q) / g.sd_q, 9) > 2.5) AS out_q
    FROM rows r JOIN guarded g USING (scenario, window_start)
    GROUP BY r.scenario, r.window_start
),
hist AS (
    SELECT g.*, o.out_p, o.out_q,
           avg(mean_p) OVER h AS h_avg_p, stddev_pop(mean_p) OVER h AS h_sd_p, count(mean_p) OVER h AS h_n_p,
           avg(mean_q) OVER h AS h_avg_q, stddev_pop(mean_q) OVER h AS h_sd_q, count(mean_q) OVER h AS h_n_q
    FROM guarded g JOIN outliers o USING (scenario, window_start)
    WINDOW h AS (PARTITION BY scenario ORDER BY window_start ROWS BETWEEN 19 PRECEDING AND 1 PRECEDING)
),
wide AS (
    SELECT scenario, window_start, n,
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
    SELECT scenario, window_start, 'zscore_max_price' AS kpi_name, zscore_max_price AS kpi_value, 2.5 AS threshold FROM wide
    UNION ALL SELECT scenario, window_start, 'zscore_max_quantity', zscore_max_quantity, 2.5 FROM wide
    UNION ALL SELECT scenario, window_start, 'anomaly_rate', anomaly_rate, 0.20 FROM wide
    UNION ALL SELECT scenario, window_start, 'drift_price', drift_price, 3.0 FROM wide
    UNION ALL SELECT scenario, window_start, 'drift_quantity', drift_quantity, 3.0 FROM wide
    UNION ALL SELECT scenario, window_start, 'data_volume', CAST(n AS DOUBLE), 0.0 FROM wide
)
SELECT scenario, kpi_name, count(*) AS windows,
       count(*) FILTER (WHERE kpi_name <> 'data_volume' AND round(kpi_value, 9) > threshold) AS alerts
FROM long GROUP BY scenario, kpi_name
