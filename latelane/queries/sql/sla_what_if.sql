SELECT shipping_mode, extra_days, count(*) AS total_shipments, sum(late)::BIGINT AS late_shipments,
       {{late_pct}} AS late_pct, coalesce(sum(sales) FILTER (late = 1), 0)::DECIMAL(38, 2) AS late_sales
FROM (
    SELECT shipping_mode, sales, extra_days, if(delay > extra_days, 1, 0) AS late
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS extra_days FROM {{lines}})
)
GROUP BY ALL
