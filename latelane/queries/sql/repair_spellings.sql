WITH spellings AS (
    SELECT name, spelling,
           first(spelling) OVER (PARTITION BY name, trim(lower(strip_accents(spelling)), ' ')
                                 ORDER BY count(*) DESC, spelling) AS usual
    FROM (UNPIVOT shipments ON order_region, order_city, shipping_mode INTO NAME name VALUE spelling)
    GROUP BY name, spelling
)
SELECT * REPLACE (
    (SELECT usual FROM spellings WHERE name = 'order_region' AND spelling = s.order_region) AS order_region,
    (SELECT usual FROM spellings WHERE name = 'order_city' AND spelling = s.order_city) AS order_city,
    (SELECT usual FROM spellings WHERE name = 'shipping_mode' AND spelling = s.shipping_mode) AS shipping_mode
)
FROM shipments s
