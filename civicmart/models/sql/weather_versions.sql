-- Every position of every forecast's time array.
-- uses: snapshots
SELECT strptime(hour ->> '$', '%Y-%m-%dT%H:%M')::TIMESTAMPTZ AS recorded_at,
       (temperature ->> '$')::DOUBLE AS temperature_c,
       (precipitation ->> '$')::DOUBLE AS precipitation_mm,
       (wind ->> '$')::DOUBLE AS wind_speed_kmh,
       (humidity ->> '$')::DOUBLE AS humidity_pct,
       ingested_at
FROM (
    SELECT ingested_at,
           unnest(range(json_array_length(doc, '$.hourly.time')::BIGINT)) AS position,
           unnest(json_value(doc, '$.hourly.time[*]')) AS hour,
           unnest(json_value(doc, '$.hourly.temperature_2m[*]')) AS temperature,
           unnest(json_value(doc, '$.hourly.precipitation[*]')) AS precipitation,
           unnest(json_value(doc, '$.hourly.wind_speed_10m[*]')) AS wind,
           unnest(json_value(doc, '$.hourly.relative_humidity_2m[*]')) AS humidity
    FROM snapshots
    WHERE feed = 'weather'
)
WHERE position IS NOT NULL
