SELECT to_timestamp(86400 * first_day) AS window_start, to_timestamp(86400 * (first_day + 7)) AS window_end,
       count(*) AS responses,
       count(*) FILTER (status IS DISTINCT FROM 200) AS failed,
       count(*) FILTER (epoch_us(landed_at) - epoch_us(fetched_at) > 3600000000) AS landed_late
FROM (
    SELECT *, floor(epoch_us(fetched_at) / 86400000000) - unnest(range(7)) AS first_day
    FROM (SELECT DISTINCT * FROM current_responses)
)
GROUP BY first_day
