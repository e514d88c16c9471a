-- One row per group of replayed copies, the smallest row_key kept.
SELECT row_key, tx_id, user_id, event_time, price, quantity, category, is_poisoned, attack_type, ingested_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY tx_id, user_id, event_time, CASE WHEN isnan(price) THEN 'NaN' ELSE CAST(price AS VARCHAR) END,
                     quantity, category, is_poisoned, attack_type
        ORDER BY row_key) AS rn
    FROM tx_archive)
WHERE rn = 1
