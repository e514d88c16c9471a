-- Count and sum of durations per metric.
SELECT metric, count(seconds) AS count, coalesce(sum(seconds), 0) AS sum FROM latency_obs GROUP BY metric
