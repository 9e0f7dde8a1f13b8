-- The latest forecast for each hour.
-- uses: weather_versions
SELECT DISTINCT ON (recorded_at) *
FROM weather_versions
WHERE recorded_at IS NOT NULL
ORDER BY ingested_at DESC, temperature_c DESC, precipitation_mm DESC, wind_speed_kmh DESC, humidity_pct DESC
