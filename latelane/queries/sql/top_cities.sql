SELECT order_city, count(*) AS shipment_count
FROM shipments
WHERE order_city IS NOT NULL
GROUP BY ALL
ORDER BY shipment_count DESC, order_city
LIMIT 10
