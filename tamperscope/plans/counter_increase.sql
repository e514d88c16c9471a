-- Total increase of each counter, bridging resets.
WITH ups AS (
    SELECT series, label, value,
           lag(value) OVER (PARTITION BY series, label ORDER BY updated_at, value) AS prev,
           row_number() OVER (PARTITION BY series, label ORDER BY updated_at DESC, value DESC) AS rev
    FROM gauge_updates WHERE kind = 'counter' AND NOT isnan(value)
)
SELECT series, label,
       sum(CASE WHEN prev IS NULL THEN value WHEN value >= prev THEN value - prev ELSE value END) AS increase,
       count(*) FILTER (WHERE value < prev) AS resets,
       max(CASE WHEN rev = 1 THEN value END) AS last_value
FROM ups GROUP BY series, label
