-- Each user's last accepted row by (event_time, tx_id, row_key), repaired values.
WITH repaired AS (
    SELECT *,
           CASE WHEN isnan(price) THEN NULL WHEN price < 0 THEN 0.01 ELSE price END AS fixed_price,
           CASE WHEN quantity < 1 THEN 1 ELSE quantity END AS fixed_quantity
    FROM tx_archive
),
gated AS (
    SELECT *,
           CASE WHEN fixed_price > 5000 THEN 'price'
                WHEN category IS NULL
                  OR category NOT IN ('electronics', 'apparel', 'grocery', 'books', 'household')
                THEN 'category' END AS reason
    FROM repaired
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, tx_id DESC, row_key DESC) AS rn
    FROM gated WHERE reason IS NULL
)
SELECT user_id, event_time, row_key, fixed_price AS price, fixed_quantity AS quantity FROM ranked WHERE rn = 1
