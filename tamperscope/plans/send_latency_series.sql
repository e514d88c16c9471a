-- Mean send duration over the trailing 60 seconds at hourly ticks of the last day.
WITH ticks AS (
    SELECT unnest(generate_series(TIMESTAMP '2025-03-30 00:00:00', TIMESTAMP '2025-03-31 00:00:00', INTERVAL 1 HOUR)) AS ts
),
obs AS (SELECT make_timestamp(epoch_us(observed_at)) AS t, seconds FROM latency_obs
        WHERE metric = 'send' AND seconds IS NOT NULL)
SELECT k.ts, avg(o.seconds) AS mean_seconds
FROM ticks k LEFT JOIN obs o ON o.t > k.ts - INTERVAL 60 SECOND AND o.t <= k.ts
GROUP BY k.ts
