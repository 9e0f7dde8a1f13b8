-- The nine published models.
-- uses: stg_weather, dim_date, dim_route, dim_stop, dim_neighborhood, fact_transit_performance, fact_incident_trends
SELECT model, if(model LIKE 'stg%', 'staging', 'warehouse') AS layer,
       if(model LIKE 'stg%', 'view', 'table') AS stored_as, column_names, row_count
FROM (VALUES
    ('stg_weather', (SELECT count(*) FROM stg_weather),
     'recorded_at,temperature_c,precipitation_mm,wind_speed_kmh,humidity_pct,ingested_at'),
    ('stg_transit', (SELECT count(*) FROM stg_transit),
     'trip_id,route_id,stop_id,arrival_delay_seconds,departure_delay_seconds,recorded_at,ingested_at'),
    ('stg_incidents', (SELECT count(*) FROM stg_incidents),
     'service_request_id,requested_datetime,status,service_name,agency_responsible,address,'
     || 'latitude,longitude,neighborhood,source,ingested_at'),
    ('dim_date', (SELECT count(*) FROM dim_date),
     'date_hour,date,hour,day_of_week,day_of_week_num,is_weekend,month,year,is_rush_hour'),
    ('dim_route', (SELECT count(*) FROM dim_route), 'route_id,first_seen,last_seen'),
    ('dim_stop', (SELECT count(*) FROM dim_stop), 'stop_id,route_id,first_seen,last_seen'),
    ('dim_neighborhood', (SELECT count(*) FROM dim_neighborhood),
     'neighborhood,avg_latitude,avg_longitude,incident_count'),
    ('fact_transit_performance', (SELECT count(*) FROM fact_transit_performance),
     'date_hour,route_id,avg_delay_seconds,max_delay_seconds,trip_count,stop_update_count,on_time_pct'),
    ('fact_incident_trends', (SELECT count(*) FROM fact_incident_trends),
     'date,neighborhood,service_name,incident_count,avg_resolution_hours,open_count,closed_count')
) AS models(model, row_count, column_names)
