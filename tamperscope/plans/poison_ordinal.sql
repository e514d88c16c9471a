-- Running count of stored poisoned labels in event order.
SELECT row_key, k, CAST(0.1 AS DOUBLE) * k AS drift_level FROM (
    SELECT row_key, count(*) FILTER (WHERE is_poisoned) OVER (ORDER BY event_time, tx_id, row_key
                                                              ROWS UNBOUNDED PRECEDING) AS k
    FROM tx_archive)
