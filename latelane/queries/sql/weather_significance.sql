WITH conditions AS (SELECT weather_condition, count(*) AS n, sum(late) AS x FROM {{lines_with_weather}} GROUP BY ALL),
compared AS (
    SELECT *, (SELECT n FROM conditions WHERE weather_condition = 'Clear') AS n0,
           (SELECT x FROM conditions WHERE weather_condition = 'Clear') AS x0
    FROM conditions
)
SELECT weather_condition, n, 100 * (x / n - x0 / n0) AS diff_pct,
       (x / n - x0 / n0) / nullif(sqrt((x + x0) / (n + n0) * (1 - (x + x0) / (n + n0)) * (1 / n + 1 / n0)), 0) AS z,
       n < 30 AS small_sample
FROM compared
