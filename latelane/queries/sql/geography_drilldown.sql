WITH places AS (
    SELECT (4 - bit_count(grouping(market, order_region, order_country, order_city)))::INTEGER AS depth,
           market, order_region, order_country, order_city,
           count(*) AS total_shipments, sum(late)::BIGINT AS late_shipments
    FROM {{lines}}
    GROUP BY market, ROLLUP (order_region, order_country, order_city)
)
SELECT *, late_shipments / nullif(sum(late_shipments) OVER siblings, 0) AS parent_late_share,
       rank() OVER (siblings ORDER BY late_shipments DESC)::INTEGER AS late_rank
FROM places
WINDOW siblings AS (PARTITION BY depth, if(depth > 1, market, NULL), if(depth > 2, order_region, NULL),
                                 if(depth > 3, order_country, NULL))
