-- Punctuality per route, in and outside rush hours and weekends.
-- uses: delays, dim_date
SELECT route_id, is_weekend, is_rush_hour, count(*) AS stop_update_count, avg(delay) AS avg_delay_seconds,
       (sum(points) + count(*)) // (2 * count(*)) / 100 AS on_time_pct
FROM delays
LEFT JOIN dim_date USING (date_hour)
GROUP BY ALL
