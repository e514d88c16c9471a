-- Daily share of labelled rows that are poisoned.
SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS row_count, count(is_poisoned) AS labelled,
       count(*) FILTER (WHERE is_poisoned) AS poisoned,
       CASE WHEN count(is_poisoned) > 0 THEN (count(*) FILTER (WHERE is_poisoned)) / count(is_poisoned) END AS share
FROM tx_archive GROUP BY 1
