WITH rates AS (
    SELECT dimension, round(10 * {{late_pct}}) AS tenths
    FROM (UNPIVOT {{lines}}
          ON order_region, shipping_mode, market, category_name, customer_segment, department_name
          INTO NAME dimension VALUE factor_value)
    GROUP BY dimension, factor_value
    HAVING count(*) > 30
)
SELECT dimension, min(tenths) / 10 AS min_pct, max(tenths) / 10 AS max_pct,
       (max(tenths) - min(tenths)) / 10 AS spread,
       row_number() OVER (ORDER BY max(tenths) - min(tenths) DESC, dimension)::INTEGER AS spread_rank
FROM rates
GROUP BY dimension
