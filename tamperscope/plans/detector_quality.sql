-- Rows per ground-truth group and how many the outlier flags catch.
WITH rows AS (
    SELECT row_key, is_poisoned, attack_type,
           make_timestamp(epoch_us(event_time) - epoch_us(event_time) % 3600000000) AS window_start,
           CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
           CAST(quantity AS DOUBLE) AS quantity
    FROM tx_archive
),
stats AS (
    SELECT window_start, count(*) AS n,
           coalesce(avg(price), 0) AS mean_p, coalesce(stddev_samp(price), 0) AS sd_p,
           coalesce(avg(quantity), 0) AS mean_q, coalesce(stddev_samp(quantity), 0) AS sd_q
    FROM rows GROUP BY window_start
),
scored AS (
    SELECT r.*,
           CASE WHEN s.n > 5 AND s.sd_p > 1e-12 * greatest(1, abs(s.mean_p)) AND r.price IS NOT NULL
                THEN abs(r.price - s.mean_p) / s.sd_p END AS z_price,
           CASE WHEN s.n > 5 AND s.sd_q > 1e-12 * greatest(1, abs(s.mean_q)) AND r.quantity IS NOT NULL
                THEN abs(r.quantity - s.mean_q) / s.sd_q END AS z_quantity
    FROM rows r JOIN stats s USING (window_start)
),
flags AS (
    SELECT *, coalesce(round(z_price, 9) > 2.5, false) AS price_outlier,
              coalesce(round(z_quantity, 9) > 2.5, false) AS quantity_outlier
    FROM scored
),
groups AS (
    SELECT CASE WHEN NOT is_poisoned THEN 'clean' ELSE coalesce(attack_type, 'unknown') END AS label_group,
           price_outlier OR quantity_outlier AS flagged
    FROM flags WHERE is_poisoned IS NOT NULL
)
SELECT label_group, count(*) AS row_count, count(*) FILTER (WHERE flagged) AS flagged,
       (count(*) FILTER (WHERE flagged)) / count(*) AS flagged_share
FROM groups GROUP BY label_group
