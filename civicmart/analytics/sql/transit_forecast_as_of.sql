-- Each trip report with the forecast that was known at that moment.
-- uses: stg_transit, weather_versions
WITH forecasts AS (
    SELECT DISTINCT ON (recorded_at, ingested_at) * FROM weather_versions ORDER BY ALL DESC
)
SELECT trip_id, report.recorded_at, ingested_at AS forecast_ingested_at, temperature_c, precipitation_mm
FROM (SELECT DISTINCT trip_id, recorded_at FROM stg_transit WHERE recorded_at IS NOT NULL) AS report
ASOF LEFT JOIN forecasts
    ON date_trunc('hour', report.recorded_at) = forecasts.recorded_at AND report.recorded_at >= ingested_at
