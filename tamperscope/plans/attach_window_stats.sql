-- Each row with its hourly window's mean and sample deviation.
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
)
SELECT r.row_key, r.window_start, s.n, s.mean_price, s.sd_price, s.mean_quantity, s.sd_quantity
FROM rows r JOIN stats s USING (window_start)
