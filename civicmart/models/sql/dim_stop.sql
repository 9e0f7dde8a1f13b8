-- Every stop, with its most frequent route and its first and last sighting.
-- uses: stg_transit
SELECT stop_id,
       (
           SELECT route_id FROM stg_transit AS votes
           WHERE votes.stop_id = stops.stop_id AND route_id IS NOT NULL
           GROUP BY ALL ORDER BY count(*) DESC, route_id LIMIT 1
       ) AS route_id,
       list_min(times) AS first_seen,
       list_max(times) AS last_seen
FROM (SELECT stop_id, list(recorded_at) AS times FROM stg_transit GROUP BY ALL) AS stops
WHERE stop_id IS NOT NULL
