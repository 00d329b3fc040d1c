SELECT order_city, count(*) AS estimated_count
FROM shipments
WHERE order_city IS NOT NULL
GROUP BY ALL
HAVING 100 * count(*) >= (SELECT count(order_city) FROM shipments)
