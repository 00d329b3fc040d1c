WITH readings AS (SELECT city, pulled_at_utc, {{pull_day}} AS day FROM weather_log),
pulls AS (SELECT city, day, count(DISTINCT pulled_at_utc) AS n, max(pulled_at_utc) AS latest FROM readings GROUP BY ALL),
hub_days AS (
    SELECT *, count(n) OVER (PARTITION BY city ORDER BY day) AS pulled_so_far
    FROM (SELECT city, unnest((SELECT generate_series(min(day), max(day), INTERVAL 1 DAY) FROM readings))::DATE AS day
          FROM hubs)
    LEFT JOIN pulls USING (city, day)
),
gaps AS (SELECT *, count(*) FILTER (n IS NULL) OVER (PARTITION BY city, pulled_so_far) AS gap FROM hub_days)
SELECT city, count(n)::INTEGER AS days_pulled, (count(day) - count(n))::INTEGER AS days_missed,
       count(*) FILTER (n > 1)::INTEGER AS rerun_days, coalesce(max(gap), 0)::INTEGER AS longest_gap_days,
       max(latest) AS last_pull
FROM hubs
LEFT JOIN gaps USING (city)
GROUP BY city
