-- Each user's last accepted price at each hourly tick of the last day.
WITH repaired AS (
    SELECT *,
           CASE WHEN isnan(price) THEN NULL WHEN price < 0 THEN 0.01 ELSE price END AS fixed_price,
           CASE WHEN quantity < 1 THEN 1 ELSE quantity END AS fixed_quantity
    FROM tx_archive
),
accepted AS (
    SELECT * FROM repaired
    WHERE coalesce(fixed_price <= 5000, true)
      AND category IN ('electronics', 'apparel', 'grocery', 'books', 'household')
),
ticks AS (
    SELECT unnest(generate_series(TIMESTAMP '2025-03-30 00:00:00', TIMESTAMP '2025-03-31 00:00:00', INTERVAL 1 HOUR)) AS ts
),
ranked AS (
    SELECT a.user_id, k.ts, a.fixed_price AS price,
           row_number() OVER (PARTITION BY a.user_id, k.ts ORDER BY a.event_time DESC, a.tx_id DESC, a.row_key DESC) AS rn
    FROM accepted a JOIN ticks k ON make_timestamp(epoch_us(a.event_time)) <= k.ts
)
SELECT user_id, ts, price FROM ranked WHERE rn = 1
