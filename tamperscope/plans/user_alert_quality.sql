-- Per z-score KPI, how the per-user daily alerts line up with user-days whose largest value is on a poisoned row.
WITH rows AS (
    SELECT user_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day,
           CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
           CAST(quantity AS DOUBLE) AS quantity,
           coalesce(is_poisoned, false) AS poisoned
    FROM tx_archive
),
stats AS (
    SELECT user_id, day, count(*) AS n,
           coalesce(avg(price), 0) AS mp, coalesce(stddev_samp(price), 0) AS sp, max(price) AS xp,
           coalesce(avg(quantity), 0) AS mq, coalesce(stddev_samp(quantity), 0) AS sq, max(quantity) AS xq
    FROM rows GROUP BY user_id, day
),
tops AS (
    SELECT s.user_id, s.day,
           coalesce(bool_or(r.poisoned) FILTER (WHERE r.price = s.xp), false) AS top_p,
           coalesce(bool_or(r.poisoned) FILTER (WHERE r.quantity = s.xq), false) AS top_q
    FROM stats s JOIN rows r
      ON r.user_id IS NOT DISTINCT FROM s.user_id AND r.day IS NOT DISTINCT FROM s.day
    GROUP BY s.user_id, s.day
),
scored AS (
    SELECT s.user_id, s.day,
           CASE WHEN n > 5 AND sp > 1e-12 * greatest(1, abs(mp)) THEN abs(xp - mp) / sp ELSE 0 END AS zp,
           CASE WHEN n > 5 AND sq > 1e-12 * greatest(1, abs(mq)) THEN abs(xq - mq) / sq ELSE 0 END AS zq,
           t.top_p, t.top_q
    FROM stats s JOIN tops t
      ON t.user_id IS NOT DISTINCT FROM s.user_id AND t.day IS NOT DISTINCT FROM s.day
),
long AS (
    SELECT 'zscore_max_price' AS kpi_name, round(zp, 9) > 2.5 AS alert, top_p AS attacked FROM scored
    UNION ALL
    SELECT 'zscore_max_quantity', round(zq, 9) > 2.5, top_q FROM scored
),
counts AS (
    SELECT kpi_name, count(*) AS user_days,
           count(*) FILTER (WHERE alert) AS alerts,
           count(*) FILTER (WHERE attacked) AS attacked_user_days,
           count(*) FILTER (WHERE alert AND attacked) AS true_alerts
    FROM long GROUP BY kpi_name
)
SELECT kpi_name, user_days, alerts, attacked_user_days, true_alerts,
       CASE WHEN alerts > 0 THEN true_alerts / alerts END AS precision,
       CASE WHEN attacked_user_days > 0 THEN true_alerts / attacked_user_days END AS recall
FROM counts
