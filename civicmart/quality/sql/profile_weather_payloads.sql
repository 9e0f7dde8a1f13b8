-- A summary of every weather snapshot.
-- uses: snapshots
SELECT ingested_at,
       if(json_type(doc, '$.hourly.time') = 'ARRAY', json_array_length(doc, '$.hourly.time')::BIGINT, NULL)
           AS hour_count,
       try_cast(doc ->> '$.current_weather.temperature' AS DOUBLE) AS temperature_c,
       try_cast(doc ->> '$.current_weather.windspeed' AS DOUBLE) AS wind_speed_kmh,
       try_cast(regexp_extract(doc ->> '$.current_weather.weathercode', '^[+-]?\d+$') AS BIGINT) AS weather_code,
       try_cast(doc ->> '$.hourly.relative_humidity_2m[0]' AS DOUBLE) AS first_humidity_pct,
       try_cast(doc ->> '$.hourly.precipitation[0]' AS DOUBLE) AS first_precipitation_mm
FROM snapshots
WHERE feed = 'weather'
