-- Rows that the gates reject, with their stored values and the first gate that does.
WITH reasons AS (
    SELECT *,
           CASE WHEN NOT isnan(price) AND price > 5000 THEN 'price'
                WHEN category IS NULL
                  OR category NOT IN ('electronics', 'apparel', 'grocery', 'books', 'household')
                THEN 'category' END AS reject_reason
    FROM tx_archive
)
SELECT row_key, tx_id, user_id, event_time, price, quantity, category, is_poisoned, attack_type, reject_reason
FROM reasons WHERE reject_reason IS NOT NULL
