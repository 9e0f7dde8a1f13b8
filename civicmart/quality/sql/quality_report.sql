-- The 22 column assertions.
-- uses: stg_weather, dim_date, dim_route, dim_stop, dim_neighborhood, fact_transit_performance, fact_incident_trends
WITH cells(model, column_name, value) AS (
    SELECT 'stg_weather', 'recorded_at', recorded_at::VARCHAR FROM stg_weather
    UNION ALL SELECT 'stg_weather', 'temperature_c', temperature_c FROM stg_weather
    UNION ALL SELECT 'stg_transit', 'trip_id', trip_id FROM stg_transit
    UNION ALL SELECT 'stg_transit', 'route_id', route_id FROM stg_transit
    UNION ALL SELECT 'stg_transit', 'stop_id', stop_id FROM stg_transit
    UNION ALL SELECT 'stg_incidents', 'service_request_id', service_request_id FROM stg_incidents
    UNION ALL SELECT 'stg_incidents', 'requested_datetime', requested_datetime FROM stg_incidents
    UNION ALL SELECT 'stg_incidents', 'status', status FROM stg_incidents
    UNION ALL SELECT 'dim_date', 'date_hour', date_hour FROM dim_date
    UNION ALL SELECT 'dim_route', 'route_id', route_id FROM dim_route
    UNION ALL SELECT 'dim_stop', 'stop_id', stop_id FROM dim_stop
    UNION ALL SELECT 'dim_neighborhood', 'neighborhood', neighborhood FROM dim_neighborhood
    UNION ALL SELECT 'fact_transit_performance', 'date_hour', date_hour FROM fact_transit_performance
    UNION ALL SELECT 'fact_transit_performance', 'route_id', route_id FROM fact_transit_performance
    UNION ALL SELECT 'fact_incident_trends', 'date', date FROM fact_incident_trends
    UNION ALL SELECT 'fact_incident_trends', 'neighborhood', neighborhood FROM fact_incident_trends
    UNION ALL SELECT 'fact_incident_trends', 'service_name', service_name FROM fact_incident_trends
), tallies AS (
    SELECT *, count(*) AS n FROM cells GROUP BY ALL
)
SELECT *, failures = 0 AS passed
FROM (
    SELECT model, column_name, 'not_null' AS rule, sum(if(value IS NULL, n, 0))::BIGINT AS failures
    FROM tallies
    GROUP BY ALL
    UNION ALL
    SELECT model, column_name, 'unique', count(value) FILTER (n > 1)
    FROM tallies
    WHERE model LIKE 'dim%' OR column_name = 'service_request_id'
    GROUP BY ALL
)
