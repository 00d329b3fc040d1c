SELECT *, city IS NOT NULL AND pulled_at_utc IS NOT NULL
              AND count(*) OVER (PARTITION BY city, pulled_at_utc) > 1 AS is_conflict
FROM (SELECT *, count(*) AS copies FROM weather_log GROUP BY ALL)
