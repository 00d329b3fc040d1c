SELECT category_name, count(*) AS total_shipments, {{late_pct}} AS late_pct
FROM {{lines}}
GROUP BY ALL
ORDER BY late_pct DESC, category_name NULLS LAST
LIMIT 15
