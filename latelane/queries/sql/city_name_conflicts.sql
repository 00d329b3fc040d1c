SELECT trim(lower(strip_accents(order_city)), ' ') AS city_key,
       first(order_city ORDER BY uses DESC, order_city) AS main_spelling,
       count(DISTINCT order_city) AS spellings, count(DISTINCT order_country) AS countries, count(*) AS total_shipments
FROM (SELECT *, count(*) OVER (PARTITION BY order_city) AS uses FROM shipments WHERE order_city IS NOT NULL)
GROUP BY ALL
HAVING spellings > 1 OR countries > 1
