-- Mean sale with and without poisoned rows, per day and category and per day.
WITH copies AS (
    SELECT *, row_number() OVER (
        PARTITION BY tx_id, user_id, event_time, CASE WHEN isnan(price) THEN 'NaN' ELSE CAST(price AS VARCHAR) END,
                     quantity, category, is_poisoned, attack_type
        ORDER BY row_key) AS copy
    FROM tx_archive
),
sales AS (
    SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, category, coalesce(is_poisoned, false) AS poisoned,
           CASE WHEN price < 0 THEN 0.01 ELSE price END * greatest(quantity, 1) AS value
    FROM copies
    WHERE copy = 1 AND price <= 5000 AND NOT isnan(price) AND quantity IS NOT NULL
      AND category IN ('electronics', 'apparel', 'grocery', 'books', 'household')
),
means AS (
    SELECT day, coalesce(category, 'all') AS category, count(*) AS sales, count(*) FILTER (WHERE poisoned) AS poisoned_sales,
           avg(value) AS mean_value, avg(value) FILTER (WHERE NOT poisoned) AS clean_mean_value
    FROM sales GROUP BY GROUPING SETS ((day, category), (day))
)
SELECT *, mean_value / nullif(clean_mean_value, 0) AS distortion FROM means
