-- Hash-drawn attack labels: 15% of rows, four types uniformly.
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
)
SELECT row_key, is_poisoned, attack_type FROM labelled
