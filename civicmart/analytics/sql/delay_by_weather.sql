-- Punctuality per route and kind of rain.
-- uses: delays, stg_weather
SELECT route_id,
       CASE WHEN precipitation_mm >= 2.5 THEN 'heavy' WHEN precipitation_mm > 0 THEN 'light'
            WHEN precipitation_mm <= 0 THEN 'dry' ELSE 'unknown' END AS rain,
       count(*) AS stop_update_count, count(DISTINCT date_hour) AS hours, avg(delay) AS avg_delay_seconds,
       (sum(points) + count(*)) // (2 * count(*)) / 100 AS on_time_pct
FROM delays
LEFT JOIN stg_weather ON stg_weather.recorded_at = date_hour
GROUP BY ALL
