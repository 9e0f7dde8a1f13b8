-- Weather, punctuality and new requests per hour.
-- uses: stg_weather, delays, stg_incidents, dim_date
SELECT date_hour, is_rush_hour, max(temperature_c) AS temperature_c, max(precipitation_mm) AS precipitation_mm,
       count(points) AS stop_update_count, count(DISTINCT trip_id) AS trip_count,
       (sum(points) + count(points)) // nullif(2 * count(points), 0) / 100 AS on_time_pct,
       count(service_request_id) AS incident_count
FROM (
    SELECT date_trunc('hour', recorded_at) AS date_hour,
           if(date_hour = recorded_at, temperature_c, NULL) AS temperature_c,
           if(date_hour = recorded_at, precipitation_mm, NULL) AS precipitation_mm
    FROM stg_weather
    UNION ALL BY NAME SELECT date_trunc('hour', recorded_at) AS date_hour FROM stg_transit
    UNION ALL BY NAME SELECT date_hour, trip_id, points FROM delays
    UNION ALL BY NAME SELECT date_trunc('hour', requested_datetime) AS date_hour, service_request_id FROM stg_incidents
)
LEFT JOIN dim_date USING (date_hour)
WHERE date_hour IS NOT NULL
GROUP BY ALL
