-- Run time and delay gained per route and pair of successive stops.
-- uses: passages
SELECT route_id, from_stop_id, to_stop_id, count(*) AS passages, avg(run) AS avg_run_seconds,
       avg(gain) AS avg_gain_seconds, max(gain) AS max_gain_seconds
FROM passages
GROUP BY ALL
