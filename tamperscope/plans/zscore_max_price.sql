-- Z-score of the largest price per hourly window.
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
scored AS (
    SELECT window_start, CASE WHEN n > 5 AND sd_price > 1e-12 * greatest(1, abs(mean_price))
                              THEN abs(max_price - mean_price) / sd_price ELSE 0 END AS value
    FROM stats
)
SELECT window_start, CAST(value AS DOUBLE) AS value, round(value, 9) > 2.5 AS is_anomaly FROM scored
