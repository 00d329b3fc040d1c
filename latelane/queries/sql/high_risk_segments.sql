WITH lines AS {{lines}},
segments AS (
    SELECT order_region, order_city, shipping_mode, category_name, customer_segment,
           count(*) AS total_shipments, sum(late)::BIGINT AS late_shipments,
           5 - bit_count(grouping(order_region, order_city, shipping_mode, category_name, customer_segment)) AS fixed,
           sum(late) * (SELECT count(*) FROM lines) AS observed,
           count(*) * (SELECT sum(late) FROM lines) AS expected
    FROM lines
    GROUP BY CUBE (order_region, order_city, shipping_mode, category_name, customer_segment)
)
SELECT * EXCLUDE (fixed, observed, expected), observed / nullif(expected, 0) AS lift
FROM segments
WHERE fixed BETWEEN 1 AND 3
  AND fixed = list_count([order_region, order_city, shipping_mode, category_name, customer_segment])
  AND total_shipments > 30 AND expected > 0 AND 4 * observed >= 5 * expected
