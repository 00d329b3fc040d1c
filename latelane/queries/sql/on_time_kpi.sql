SELECT (2000 * sum(1 - late) + count(*)) // (2 * count(*)) / 10 AS on_time_pct,
       {{mean_delay}} AS avg_delay_days,
       count(*) AS total_shipments
FROM {{lines}}
