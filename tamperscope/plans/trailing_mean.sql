-- Mean duration per metric over the trailing hour at each hourly tick.
WITH ticks AS (
    SELECT unnest(generate_series(TIMESTAMP '2025-03-03 01:00:00', TIMESTAMP '2025-03-31 00:00:00', INTERVAL 1 HOUR)) AS ts
),
metrics AS (SELECT DISTINCT metric FROM latency_obs),
obs AS (SELECT metric, make_timestamp(epoch_us(observed_at)) AS t, seconds FROM latency_obs WHERE seconds IS NOT NULL)
SELECT m.metric, k.ts, count(o.seconds) AS count, sum(o.seconds) / count(o.seconds) AS mean_seconds
FROM metrics m CROSS JOIN ticks k
LEFT JOIN obs o ON o.metric = m.metric AND o.t > k.ts - INTERVAL 1 HOUR AND o.t <= k.ts
GROUP BY m.metric, k.ts
