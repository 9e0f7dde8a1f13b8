-- Each route's stops and worst delay.
-- uses: dim_route, dim_stop
SELECT route_id, first_seen,
       (SELECT count(*) FROM dim_stop WHERE route_id = route.route_id) AS primary_stops,
       (SELECT count(DISTINCT stop_id) FROM stg_transit WHERE route_id = route.route_id) AS served_stops,
       (SELECT max(arrival_delay_seconds) FROM stg_transit WHERE route_id = route.route_id) AS worst_delay_seconds
FROM dim_route AS route
