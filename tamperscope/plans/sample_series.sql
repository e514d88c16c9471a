-- Gauges and counters sampled every 15 s over the last 15 minutes, last value held.
WITH ticks AS (
    SELECT unnest(generate_series(TIMESTAMP '2025-03-30 23:45:00', TIMESTAMP '2025-03-31 00:00:00', INTERVAL 15 SECOND)) AS ts
),
ups AS (SELECT series, label, make_timestamp(epoch_us(updated_at)) AS t, value FROM gauge_updates WHERE NOT isnan(value)),
series AS (SELECT DISTINCT series, label FROM ups),
latest AS (
    SELECT s.series, s.label, k.ts,
           (SELECT max(u.t) FROM ups u WHERE u.series = s.series AND u.label IS NOT DISTINCT FROM s.label AND u.t <= k.ts) AS last_t
    FROM series s CROSS JOIN ticks k
)
SELECT l.series, l.label, l.ts,
       (SELECT max(u.value) FROM ups u WHERE u.series = l.series AND u.label IS NOT DISTINCT FROM l.label AND u.t = l.last_t) AS value
FROM latest l WHERE l.last_t IS NOT NULL
