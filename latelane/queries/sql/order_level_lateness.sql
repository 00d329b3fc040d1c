SELECT order_id, count(*) AS line_count, sum(late)::BIGINT AS late_lines,
       try_cast(max(delay) AS INTEGER) AS max_delay_days,
       coalesce(sum(sales), 0)::DECIMAL(38, 2) AS order_sales,
       coalesce(sum(sales) FILTER (late = 1), 0)::DECIMAL(38, 2) AS late_sales,
       CASE WHEN max(late) = 0 THEN 'on_time' WHEN min(late) = 1 THEN 'late' ELSE 'partly_late' END AS outcome
FROM {{lines}}
WHERE order_id IS NOT NULL
GROUP BY ALL
