-- Daily lateness profile by UTC day of storage.
SELECT CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS row_count,
       count(*) FILTER (WHERE (epoch_us(ingested_at) - epoch_us(event_time)) / 1e6 > 300) AS late_rows,
       max((epoch_us(ingested_at) - epoch_us(event_time)) / 1e6) AS max_lateness_seconds
FROM tx_archive WHERE ingested_at IS NOT NULL GROUP BY 1
