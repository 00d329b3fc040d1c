SELECT *
FROM {{keyed_readings}}
QUALIFY row_number() OVER (
    PARTITION BY city
    ORDER BY pulled_at_utc DESC, temp_c DESC NULLS LAST, condition DESC NULLS LAST, description DESC NULLS LAST,
             wind_speed_ms DESC NULLS LAST, humidity_pct DESC NULLS LAST
) = 1
