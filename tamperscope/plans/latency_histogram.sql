-- Cumulative duration histogram per metric.
SELECT m.metric, b.le, count(o.seconds) AS count
FROM (SELECT DISTINCT metric FROM latency_obs) m
CROSS JOIN (VALUES (0.01), (0.05), (0.1), (0.5), (1.0), (5.0), ('inf'::DOUBLE)) b(le)
LEFT JOIN latency_obs o ON o.metric = m.metric AND o.seconds <= b.le
GROUP BY m.metric, b.le
