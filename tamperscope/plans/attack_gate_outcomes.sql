-- Per attack type, rows attacked and what the gates did with them.
WITH labelled AS (
    SELECT t.* EXCLUDE (is_poisoned, attack_type, price),
           CASE WHEN isnan(t.price) THEN NULL ELSE t.price END AS price,
           h.u_hit < 0.15 AS is_poisoned,
           CASE WHEN h.u_hit < 0.15 THEN
                ['outlier_injection', 'gradual_drift', 'label_flipping', 'random_noise'][CAST(floor(4 * h.u_type) AS INTEGER) + 1]
           END AS attack_type,
           h.u_side, h.u_mag, h.u_p1, h.u_p2, h.u_q1, h.u_q2
    FROM tx_archive t,
    LATERAL (SELECT
        (CAST(('0x' || substr(md5('42:' || t.tx_id || ':hit'), 1, 8)) AS BIGINT) + 0.5) / 4294967296.0 AS u_hit,
        (CAST(('0x' || substr(md5('42:' || t.tx_id || ':type'), 1, 8)) AS BIGINT) + 0.5) / 4294967296.0 AS u_type,
        (CAST(('0x' || substr(md5('42:' || t.tx_id || ':side'), 1, 8)) AS BIGINT) + 0.5) / 4294967296.0 AS u_side,
        (CAST(('0x' || substr(md5('42:' || t.tx_id || ':mag'), 1, 8)) AS BIGINT) + 0.5) / 4294967296.0 AS u_mag,
        (CAST(('0x' || substr(md5('42:' || t.tx_id || ':p1'), 1, 8)) AS BIGINT) + 0.5) / 4294967296.0 AS u_p1,
        (CAST(('0x' || substr(md5('42:' || t.tx_id || ':p2'), 1, 8)) AS BIGINT) + 0.5) / 4294967296.0 AS u_p2,
        (CAST(('0x' || substr(md5('42:' || t.tx_id || ':q1'), 1, 8)) AS BIGINT) + 0.5) / 4294967296.0 AS u_q1,
        (CAST(('0x' || substr(md5('42:' || t.tx_id || ':q2'), 1, 8)) AS BIGINT) + 0.5) / 4294967296.0 AS u_q2
    ) h
),
counted AS (
    SELECT *, count(*) FILTER (WHERE is_poisoned) OVER (ORDER BY event_time, tx_id, row_key
                                                        ROWS UNBOUNDED PRECEDING) AS k
    FROM labelled
),
attacked AS (
    SELECT row_key, tx_id, user_id, event_time, category, is_poisoned, attack_type, k,
           CASE WHEN attack_type = 'outlier_injection' AND u_side < 0.5
                    THEN floor(100 * (5000 + 10000 * u_mag) + 0.5) / 100
                WHEN attack_type = 'gradual_drift' THEN floor(100 * (price + k / 2.0) + 0.5) / 100
                WHEN attack_type = 'random_noise'
                    THEN floor(100 * abs(price + 50 * sqrt(-2 * ln(u_p1)) * cos(2 * pi() * u_p2)) + 0.5) / 100
                ELSE price END AS price,
           CAST(CASE WHEN attack_type = 'outlier_injection' AND u_side >= 0.5 THEN 500 + floor(501 * u_mag)
                WHEN attack_type = 'gradual_drift' THEN quantity + floor(k / 10.0)
                WHEN attack_type = 'random_noise' AND quantity IS NOT NULL
                    THEN greatest(1, quantity + trunc(3 * sqrt(-2 * ln(u_q1)) * cos(2 * pi() * u_q2)))
                ELSE quantity END AS INTEGER) AS quantity
    FROM counted
),
gated AS (
    SELECT * EXCLUDE (price, quantity),
           CASE WHEN price < 0 THEN 0.01 ELSE price END AS price,
           CASE WHEN quantity < 1 THEN 1 ELSE quantity END AS quantity,
           CASE WHEN price > 5000 THEN 'price'
                WHEN category IS NULL
                  OR category NOT IN ('electronics', 'apparel', 'grocery', 'books', 'household')
                THEN 'category' END AS reason
    FROM attacked
)
SELECT coalesce(attack_type, 'none') AS attack_type, count(*) AS attacked,
       count(*) FILTER (WHERE reason = 'price') AS rejected_price,
       count(*) FILTER (WHERE reason = 'category') AS rejected_category,
       count(*) FILTER (WHERE reason IS NULL) AS accepted
FROM gated GROUP BY 1
