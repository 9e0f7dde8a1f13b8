-- The time between successive vehicles per route, direction and stop.
-- uses: stop_arrivals
SELECT route_id, direction_id, stop_id, count(*) AS headways, avg(gap) AS avg_headway_seconds,
       max(gap)::BIGINT AS max_headway_seconds, count(*) FILTER (gap < 120) AS bunched
FROM (
    SELECT *, epoch(arrival_at) - epoch(lag(arrival_at) OVER platform) AS gap
    FROM stop_arrivals
    WINDOW platform AS (PARTITION BY route_id, direction_id, stop_id, start_date ORDER BY arrival_at)
)
WHERE gap IS NOT NULL
GROUP BY ALL
