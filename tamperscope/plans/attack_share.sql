-- Accepted poisoned rows per stored attack type, with their share in percent.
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
by_type AS (SELECT attack_type, count(*) AS attacks FROM gated WHERE reason IS NULL AND is_poisoned
            GROUP BY attack_type)
SELECT attack_type, attacks, 100.0 * attacks / sum(attacks) OVER () AS pct FROM by_type
