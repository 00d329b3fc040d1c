CASE WHEN weather_code BETWEEN 0 AND 1 THEN 'Clear'
     WHEN weather_code BETWEEN 2 AND 3 THEN 'Cloudy'
     WHEN weather_code BETWEEN 45 AND 48 THEN 'Fog'
     WHEN weather_code BETWEEN 51 AND 67 THEN 'Rain'
     WHEN weather_code BETWEEN 71 AND 77 THEN 'Snow'
     WHEN weather_code BETWEEN 80 AND 99 THEN 'Storm'
     ELSE 'Other' END
