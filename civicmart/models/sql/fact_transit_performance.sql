-- Delay and punctuality per hour and route.
-- uses: delays
SELECT date_hour, route_id, avg(delay) AS avg_delay_seconds, max(delay) AS max_delay_seconds,
       count(DISTINCT trip_id) AS trip_count, count() AS stop_update_count,
       (sum(points) + count()) // (2 * count()) / 100 AS on_time_pct
FROM delays
GROUP BY ALL
