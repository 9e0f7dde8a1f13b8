-- Daily and seven-day punctuality per route.
-- uses: delays
WITH days AS (
    SELECT route_id, recorded_at::DATE AS date, count(*) AS n, sum(points) AS points FROM delays GROUP BY ALL
)
SELECT day.route_id, day.date, day.n AS stop_update_count, (day.points + day.n) // (2 * day.n) / 100 AS on_time_pct,
       sum(week.n)::BIGINT AS stop_update_count_7d,
       (sum(week.points) + sum(week.n)) // (2 * sum(week.n)) / 100 AS on_time_pct_7d
FROM days AS day
JOIN days AS week ON week.route_id = day.route_id AND week.date BETWEEN day.date - 6 AND day.date
GROUP BY ALL
