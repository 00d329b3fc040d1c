SELECT count(*) AS total_shipments,
       count(*) FILTER (verdict = 'matched') AS matched,
       (2000 * matched + count(*)) // nullif(2 * count(*), 0) / 10 AS matched_pct,
       count(*) FILTER (verdict = 'no_key') AS no_key,
       count(*) FILTER (verdict = 'city_absent') AS city_absent,
       count(*) FILTER (verdict = 'day_absent') AS day_absent
FROM (
    SELECT CASE WHEN l.order_city IS NULL OR order_day IS NULL THEN 'no_key'
                WHEN EXISTS (FROM historical_weather w WHERE w.order_city = l.order_city AND w.date = l.order_day)
                    THEN 'matched'
                WHEN EXISTS (FROM historical_weather w WHERE w.order_city = l.order_city) THEN 'day_absent'
                ELSE 'city_absent' END AS verdict
    FROM {{lines}} l
)
