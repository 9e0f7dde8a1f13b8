-- The stop updates whose deliveries disagree on the route or on either delay.
-- uses: transit_versions
WITH deliveries AS (
    SELECT DISTINCT ON (trip_id, stop_id, recorded_at, ingested_at) *, ingested_at AS delivered_at
    FROM transit_versions
    WHERE trip_id IS NOT NULL
    ORDER BY route_id DESC, arrival_delay_seconds DESC, departure_delay_seconds DESC
)
SELECT trip_id, stop_id, recorded_at,
       first(d.route_id ORDER BY delivered_at) AS first_route_id,
       last(d.route_id ORDER BY delivered_at) AS route_id,
       first(d.arrival_delay_seconds ORDER BY delivered_at) AS first_arrival_delay_seconds,
       last(d.arrival_delay_seconds ORDER BY delivered_at) AS arrival_delay_seconds,
       first(d.departure_delay_seconds ORDER BY delivered_at) AS first_departure_delay_seconds,
       last(d.departure_delay_seconds ORDER BY delivered_at) AS departure_delay_seconds,
       min(delivered_at) AS first_ingested_at, max(delivered_at) AS ingested_at, count(*) AS deliveries,
       count(DISTINCT (d.route_id, d.arrival_delay_seconds, d.departure_delay_seconds)) AS variants
FROM deliveries AS d
GROUP BY trip_id, stop_id, recorded_at
HAVING variants > 1
