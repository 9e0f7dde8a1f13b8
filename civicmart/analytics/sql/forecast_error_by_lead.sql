-- The temperature forecast's error by lead time.
-- uses: weather_versions
WITH observed AS (
    SELECT date_trunc('hour', ingested_at) AS recorded_at,
           avg(try_cast(doc ->> '$.current_weather.temperature' AS DOUBLE)) AS observed_c
    FROM snapshots
    WHERE feed = 'weather'
    GROUP BY ALL
)
SELECT (epoch_us(recorded_at) - epoch_us(ingested_at)) // 3600000000 AS lead_hours, count(*) AS forecasts,
       avg(abs(temperature_c - observed_c)) AS mean_abs_error_c,
       sqrt(avg((temperature_c - observed_c) ** 2)) AS rms_error_c
FROM weather_versions
JOIN observed USING (recorded_at)
WHERE recorded_at > ingested_at AND temperature_c - observed_c IS NOT NULL
GROUP BY ALL
