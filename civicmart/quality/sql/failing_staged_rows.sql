-- The staged rows with a null in an asserted column.
-- uses: stg_weather, stg_transit, stg_incidents
SELECT 'stg_weather' AS model, 'temperature_c' AS column_name, NULL::VARCHAR AS record_id, NULL::VARCHAR AS stop_id,
       recorded_at AS event_time, ingested_at
FROM stg_weather WHERE temperature_c IS NULL
UNION ALL
SELECT 'stg_transit', 'route_id', trip_id, stop_id, recorded_at, ingested_at FROM stg_transit WHERE route_id IS NULL
UNION ALL
SELECT 'stg_transit', 'stop_id', trip_id, stop_id, recorded_at, ingested_at FROM stg_transit WHERE stop_id IS NULL
UNION ALL
SELECT 'stg_incidents', 'requested_datetime', service_request_id, NULL, requested_datetime, ingested_at
FROM stg_incidents WHERE requested_datetime IS NULL
UNION ALL
SELECT 'stg_incidents', 'status', service_request_id, NULL, requested_datetime, ingested_at
FROM stg_incidents WHERE status IS NULL
