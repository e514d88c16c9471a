-- Category texts rejected by the category gate.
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
)
SELECT category, count(*) AS row_count FROM gated WHERE reason = 'category' GROUP BY category
