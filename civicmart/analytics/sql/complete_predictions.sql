-- The versions that say in full which call they predict.
-- uses: transit_versions
SELECT *
FROM (
    SELECT trip_id, start_date, stop_sequence, route_id, direction_id, stop_id, arrival_at, arrival_delay_seconds,
           recorded_at, ingested_at
    FROM transit_versions
)
WHERE COLUMNS(*) IS NOT NULL
