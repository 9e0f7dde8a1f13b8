-- Every stop of every trip update.
-- uses: snapshots
WITH reports AS (
    SELECT ingested_at, unnest(json_extract(doc, '$.Entities[*].TripUpdate')) AS report
    FROM snapshots
    WHERE feed = 'transit'
), stops AS (
    SELECT ingested_at,
           json_value(report, '$.Trip.TripId') ->> '$' AS trip_id,
           json_value(report, '$.Trip.RouteId') ->> '$' AS route_id,
           json_value(report, '$.Trip.StartDate') ->> '$' AS start_date,
           json_value(report, '$.Trip.DirectionId') ->> '$' AS direction_text,
           to_timestamp((json_value(report, '$.Timestamp') ->> '$')::BIGINT) AS recorded_at,
           unnest(json_extract(report, '$.StopTimeUpdates[*]')) AS stop
    FROM reports
), texts AS (
    SELECT * EXCLUDE (stop),
           json_value(stop, '$.StopId') ->> '$' AS stop_id,
           json_value(stop, '$.StopSequence') ->> '$' AS sequence_text,
           json_value(stop, '$.Arrival.Time') ->> '$' AS time_text,
           json_value(stop, '$.Arrival.Delay') ->> '$' AS arrival_text,
           json_value(stop, '$.Departure.Delay') ->> '$' AS departure_text
    FROM stops
)
SELECT *,
       if(direction_text SIMILAR TO '[+-]?\d+', try_cast(direction_text AS BIGINT), NULL) AS direction_id,
       if(sequence_text SIMILAR TO '[+-]?\d+', try_cast(sequence_text AS BIGINT), NULL) AS stop_sequence,
       if(time_text SIMILAR TO '[+-]?\d+', try(to_timestamp(time_text::BIGINT)), NULL) AS arrival_at,
       if(arrival_text SIMILAR TO '[+-]?\d+', try_cast(arrival_text AS BIGINT), NULL) AS arrival_delay_seconds,
       if(departure_text SIMILAR TO '[+-]?\d+', try_cast(departure_text AS BIGINT), NULL) AS departure_delay_seconds
FROM texts
