-- Transit staging with the snake_case payloads recovered.
-- uses: transit_versions
WITH reports AS (
    SELECT ingested_at, unnest(json_extract(doc, '$.entity[*].trip_update')) AS report
    FROM snapshots
    WHERE feed = 'transit' AND json_type(doc, '$.Entities') IS DISTINCT FROM 'ARRAY'
), recovered AS (
    SELECT json_value(report, '$.trip.trip_id') ->> '$' AS trip_id,
           json_value(report, '$.trip.route_id') ->> '$' AS route_id,
           json_value(stop, '$.stop_id') ->> '$' AS stop_id,
           try_cast(regexp_extract(stop ->> '$.arrival.delay', '^[+-]?\d+$') AS BIGINT) AS arrival_delay_seconds,
           try_cast(regexp_extract(stop ->> '$.departure.delay', '^[+-]?\d+$') AS BIGINT) AS departure_delay_seconds,
           to_timestamp((json_value(report, '$.timestamp') ->> '$')::BIGINT) AS recorded_at,
           ingested_at,
           true AS repaired
    FROM (SELECT *, unnest(json_extract(report, '$.stop_time_update[*]')) AS stop FROM reports)
)
SELECT DISTINCT ON (trip_id, stop_id, recorded_at)
       trip_id, route_id, stop_id, arrival_delay_seconds, departure_delay_seconds, recorded_at, ingested_at, repaired
FROM (SELECT * FROM recovered UNION ALL BY NAME SELECT *, false AS repaired FROM transit_versions)
WHERE trip_id IS NOT NULL
ORDER BY ingested_at DESC, route_id DESC, arrival_delay_seconds DESC, departure_delay_seconds DESC, repaired
