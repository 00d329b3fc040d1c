WITH instants AS (
    SELECT city, pulled_at_utc, bool_or(condition = 'Snow') AS snow,
           epoch_us(pulled_at_utc) - lag(epoch_us(pulled_at_utc)) OVER (PARTITION BY city ORDER BY pulled_at_utc) AS pause
    FROM {{keyed_readings}}
    WHERE condition IN ('Rain', 'Snow', 'Thunderstorm')
    GROUP BY city, pulled_at_utc
),
numbered AS (
    SELECT *, count(*) FILTER (pause >= 36 * 3600000000) OVER (PARTITION BY city ORDER BY pulled_at_utc) AS spell
    FROM instants
)
SELECT city, min(pulled_at_utc) AS spell_start, max(pulled_at_utc) AS spell_end, count(*) AS readings,
       bool_or(snow) AS had_snow
FROM numbered
GROUP BY city, spell
