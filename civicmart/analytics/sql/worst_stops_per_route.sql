-- Each route's five stops with the highest mean delay.
-- uses: delays, dim_stop
SELECT served.route_id, row_number() OVER (PARTITION BY served.route_id ORDER BY mean DESC, n DESC, stop_id) AS place,
       stop_id, mean AS avg_delay_seconds, n AS stop_update_count,
       served.route_id = dim_stop.route_id AS is_primary_route
FROM (SELECT route_id, stop_id, avg(delay) AS mean, count(*) AS n FROM delays GROUP BY ALL) AS served
JOIN dim_stop USING (stop_id)
WHERE served.route_id IS NOT NULL
QUALIFY place <= 5
