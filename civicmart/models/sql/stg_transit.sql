-- The latest update for each trip, stop and report time.
-- uses: transit_versions
SELECT DISTINCT ON (trip_id, stop_id, recorded_at)
       trip_id, route_id, stop_id, arrival_delay_seconds, departure_delay_seconds, recorded_at, ingested_at
FROM transit_versions
WHERE trip_id IS NOT NULL
ORDER BY ingested_at DESC, route_id DESC, arrival_delay_seconds DESC, departure_delay_seconds DESC
