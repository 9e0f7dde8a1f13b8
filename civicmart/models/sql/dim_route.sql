-- Every route, with its first and last sighting.
-- uses: stg_transit
SELECT route_id, list_min(times) AS first_seen, list_max(times) AS last_seen
FROM (SELECT route_id, list(recorded_at) AS times FROM stg_transit GROUP BY ALL)
WHERE route_id IS NOT NULL
