-- Share of outlying cells per hourly window.
WITH rows AS (
    SELECT row_key, event_time,
           make_timestamp(epoch_us(event_time) - epoch_us(event_time) % 3600000000) AS window_start,
           CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
           quantity
    FROM tx_archive
),
stats AS (
    SELECT window_start, count(*) AS n,
           coalesce(avg(price), 0) AS mean_price, coalesce(stddev_samp(price), 0) AS sd_price, max(price) AS max_price,
           coalesce(avg(quantity), 0) AS mean_quantity, coalesce(stddev_samp(quantity), 0) AS sd_quantity,
           max(quantity) AS max_quantity
    FROM rows GROUP BY window_start
),
counted AS (
    SELECT r.window_start, any_value(s.n) AS n,
           count(*) FILTER (WHERE s.n > 5 AND s.sd_price > 1e-12 * greatest(1, abs(s.mean_price)) AND r.price IS NOT NULL
                            AND round(abs(r.price - s.mean_price) / s.sd_price, 9) > 2.5) AS out_price,
           count(*) FILTER (WHERE s.n > 5 AND s.sd_quantity > 1e-12 * greatest(1, abs(s.mean_quantity))
                            AND r.quantity IS NOT NULL
                            AND round(abs(r.quantity - s.mean_quantity) / s.sd_quantity, 9) > 2.5) AS out_quantity
    FROM rows r JOIN stats s USING (window_start) GROUP BY r.window_start
)
SELECT window_start, (out_price + out_quantity) / (2.0 * n) AS value,
       round((out_price + out_quantity) / (2.0 * n), 9) > 0.20 AS is_anomaly
FROM counted
