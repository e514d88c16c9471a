-- Best F1 z-score threshold per field against stored labels.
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
labelled AS (SELECT * FROM flags WHERE is_poisoned IS NOT NULL),
cands AS (SELECT round(2.0 + 0.1 * i, 1) AS t FROM range(21) r(i)),
fields AS (SELECT * FROM (VALUES ('price'), ('quantity')) f(field)),
counts AS (
    SELECT f.field, c.t,
           count(*) FILTER (WHERE round(CASE f.field WHEN 'price' THEN l.z_price ELSE l.z_quantity END, 9) > c.t) AS flagged,
           count(*) FILTER (WHERE round(CASE f.field WHEN 'price' THEN l.z_price ELSE l.z_quantity END, 9) > c.t
                            AND l.is_poisoned) AS tp,
           count(*) FILTER (WHERE l.is_poisoned) AS poisoned
    FROM fields f CROSS JOIN cands c CROSS JOIN labelled l
    GROUP BY f.field, c.t
),
ratios AS (
    SELECT field, t, CASE WHEN flagged > 0 THEN tp / flagged ELSE 0 END AS precision,
           CASE WHEN poisoned > 0 THEN tp / poisoned ELSE 0 END AS recall
    FROM counts
),
f1 AS (
    SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1
    FROM ratios
)
SELECT field, CAST(t AS DOUBLE) AS threshold, precision, recall, f1 FROM (
    SELECT *, row_number() OVER (PARTITION BY field ORDER BY f1 DESC, t DESC) AS rn FROM f1) WHERE rn = 1
