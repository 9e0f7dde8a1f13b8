-- Hourly route performance beside that hour's latest forecast.
-- uses: fact_transit_performance, stg_weather
SELECT date_hour, route_id, avg_delay_seconds, stop_update_count, on_time_pct, temperature_c, precipitation_mm
FROM fact_transit_performance
LEFT JOIN stg_weather ON recorded_at = date_hour
