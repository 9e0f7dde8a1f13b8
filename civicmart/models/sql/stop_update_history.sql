-- Every delivery of every stop update.
-- uses: transit_versions
SELECT trip_id, route_id, stop_id, arrival_delay_seconds, departure_delay_seconds, recorded_at, ingested_at
FROM transit_versions
WHERE trip_id IS NOT NULL
