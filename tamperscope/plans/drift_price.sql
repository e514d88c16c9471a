-- Drift of the hourly mean price against up to 19 earlier windows.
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
hist AS (
    SELECT window_start, mean_price AS m, avg(mean_price) OVER h AS h_avg, stddev_pop(mean_price) OVER h AS h_sd,
           count(mean_price) OVER h AS h_n
    FROM stats WINDOW h AS (ORDER BY window_start ROWS BETWEEN 19 PRECEDING AND 1 PRECEDING)
),
scored AS (
    SELECT window_start, CASE WHEN h_n >= 2 AND h_sd > 1e-12 * greatest(1, abs(h_avg))
                              THEN abs(m - h_avg) / h_sd ELSE 0 END AS value
    FROM hist
)
SELECT window_start, CAST(value AS DOUBLE) AS value, round(value, 9) > 3.0 AS is_anomaly FROM scored
