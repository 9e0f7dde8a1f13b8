-- Exact delay percentiles per route, by nearest rank.
-- uses: delays
SELECT route_id, n AS stop_update_count, sorted[(50 * n + 99) // 100] AS p50_seconds,
       sorted[(90 * n + 99) // 100] AS p90_seconds, sorted[(99 * n + 99) // 100] AS p99_seconds
FROM (SELECT route_id, count(*) AS n, list(delay ORDER BY delay) AS sorted FROM delays GROUP BY ALL)
