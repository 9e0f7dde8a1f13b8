-- What became of every version, per feed and day of delivery.
-- uses: stg_weather, stg_transit, stg_incidents
WITH entries AS (
    SELECT feed, ingested_at, 1 AS snapshots,
           (coalesce(len(CASE feed
               WHEN 'weather' THEN json_extract(doc, '$.hourly.time[*]')
               WHEN 'transit' THEN json_extract(doc, '$.Entities[*].TripUpdate.StopTimeUpdates[*]')
               ELSE json_extract(doc, '$[*]') END), 0) = 0)::INT AS barren
    FROM snapshots
    UNION ALL BY NAME
    SELECT 'weather' AS feed, ingested_at, (recorded_at IS NULL)::INT AS is_dropped FROM weather_versions
    UNION ALL BY NAME
    SELECT 'transit' AS feed, ingested_at, (trip_id IS NULL)::INT AS is_dropped,
           (arrival_text IS NOT NULL AND arrival_delay_seconds IS NULL)::INT
           + (departure_text IS NOT NULL AND departure_delay_seconds IS NULL)::INT AS nulled
    FROM transit_versions
    UNION ALL BY NAME
    SELECT 'incidents' AS feed, ingested_at, (service_request_id IS NULL)::INT AS is_dropped,
           (json_value(record, '$.lat') IS NOT NULL AND latitude IS NULL)::INT
           + (json_value(record, '$.long') IS NOT NULL AND longitude IS NULL)::INT AS nulled
    FROM incident_versions
    UNION ALL BY NAME SELECT 'weather' AS feed, ingested_at, 1 AS is_kept FROM stg_weather
    UNION ALL BY NAME SELECT 'transit' AS feed, ingested_at, 1 AS is_kept FROM stg_transit
    UNION ALL BY NAME SELECT 'incidents' AS feed, ingested_at, 1 AS is_kept FROM stg_incidents
)
SELECT feed, ingested_at::DATE AS ingest_date, count(snapshots) AS snapshots, sum(barren)::BIGINT AS barren_snapshots,
       count(is_dropped) AS versions, count(*) FILTER (is_dropped = 1) AS dropped,
       count(*) FILTER (is_dropped = 0) - count(is_kept) AS superseded, count(is_kept) AS kept,
       coalesce(sum(nulled), 0)::BIGINT AS nulled_values
FROM entries
GROUP BY ALL
