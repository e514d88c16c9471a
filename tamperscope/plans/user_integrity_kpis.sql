-- Per-user daily z-score of the largest price and quantity.
WITH stats AS (
    SELECT user_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n,
           coalesce(avg(CASE WHEN isnan(price) THEN NULL ELSE price END), 0) AS mp,
           coalesce(stddev_samp(CASE WHEN isnan(price) THEN NULL ELSE price END), 0) AS sp,
           max(CASE WHEN isnan(price) THEN NULL ELSE price END) AS xp,
           coalesce(avg(quantity), 0) AS mq, coalesce(stddev_samp(quantity), 0) AS sq, max(quantity) AS xq
    FROM tx_archive GROUP BY 1, 2
),
scored AS (
    SELECT user_id, day, n,
           CASE WHEN n > 5 AND sp > 1e-12 * greatest(1, abs(mp)) THEN abs(xp - mp) / sp ELSE 0 END AS zscore_max_price,
           CASE WHEN n > 5 AND sq > 1e-12 * greatest(1, abs(mq)) THEN abs(xq - mq) / sq ELSE 0 END AS zscore_max_quantity
    FROM stats
)
SELECT user_id, day, n, CAST(zscore_max_price AS DOUBLE) AS zscore_max_price,
       CAST(zscore_max_quantity AS DOUBLE) AS zscore_max_quantity,
       round(zscore_max_price, 9) > 2.5 OR round(zscore_max_quantity, 9) > 2.5 AS is_anomaly
FROM scored
