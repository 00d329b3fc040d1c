SELECT shipping_mode, count(*) AS n, min(days_for_shipping_real) AS min_real, max(days_for_shipping_real) AS max_real,
       {{late_pct}} AS late_pct,
       count(delay) > 30 AND min(delay) > 0
           AND count(DISTINCT (days_for_shipping_real, delay)) FILTER (delay IS NOT NULL) = 1 AS is_structural,
       CASE WHEN is_structural THEN min(days_for_shipping_real) FILTER (delay IS NOT NULL) END AS proposed_days
FROM {{lines}}
GROUP BY shipping_mode
