-- The size of every live table once the stream has caught up.
-- uses: stg_weather, dim_route, dim_stop, dim_neighborhood, fact_transit_performance, fact_incident_trends
SELECT 'stg_weather' AS model, count(*) AS row_count FROM stg_weather
UNION ALL SELECT 'stg_transit', count(*) FROM stg_transit
UNION ALL SELECT 'stg_incidents', count(*) FROM stg_incidents
UNION ALL SELECT 'fact_transit_performance', count(*) FROM fact_transit_performance
UNION ALL SELECT 'fact_incident_trends', count(*) FROM fact_incident_trends
UNION ALL SELECT 'dim_route', count(*) FROM dim_route
UNION ALL SELECT 'dim_stop', count(*) FROM dim_stop
UNION ALL SELECT 'dim_neighborhood', count(*) FROM dim_neighborhood
UNION ALL SELECT 'route_weather', count(*) FROM fact_transit_performance
