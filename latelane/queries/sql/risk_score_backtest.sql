WITH lines AS {{lines}},
scores AS (
    SELECT order_region, shipping_mode, {{risk}} AS score
    FROM lines
    WHERE order_day < DATE '2024-10-01'
    GROUP BY ALL
    HAVING count(*) > 30
),
tested AS (
    SELECT late, score FROM lines LEFT JOIN scores USING (order_region, shipping_mode)
    WHERE order_day >= DATE '2024-10-01'
)
SELECT threshold::INTEGER AS threshold,
       (SELECT count(*) FROM tested WHERE score >= threshold AND late = 1) AS true_positives,
       (SELECT count(*) FROM tested WHERE score >= threshold AND late = 0) AS false_positives,
       (SELECT count(*) FROM tested WHERE score < threshold AND late = 1) AS false_negatives,
       (SELECT count(*) FROM tested WHERE score < threshold AND late = 0) AS true_negatives,
       (SELECT count(*) FROM tested WHERE score IS NULL) AS unscored
FROM generate_series(0, 100, 10) thresholds(threshold)
