-- A summary of every transit snapshot.
-- uses: snapshots
SELECT ingested_at,
       if(json_type(entities) = 'ARRAY', json_array_length(entities)::BIGINT, NULL) AS entity_count,
       json_value(entities, '$[0].Id') ->> '$' AS first_entity_id,
       json_value(entities, '$[0].TripUpdate.Trip.TripId') ->> '$' AS first_trip_id,
       json_value(entities, '$[0].TripUpdate.Trip.RouteId') ->> '$' AS first_route_id,
       if(json_type(stops) = 'ARRAY', json_array_length(stops)::BIGINT, NULL) AS first_stop_updates
FROM (
    SELECT ingested_at, doc -> '$.Entities' AS entities, doc -> '$.Entities[0].TripUpdate.StopTimeUpdates' AS stops
    FROM snapshots
    WHERE feed = 'transit'
)
