-- Orphans and repeats in the two facts.
-- uses: dim_date, dim_route, dim_neighborhood, fact_transit_performance, fact_incident_trends
WITH verdicts(fact, check_name, value, fails) AS (
    SELECT 'fact_transit_performance', 'date_hour', date_hour::VARCHAR,
           date_hour NOT IN (SELECT date_hour FROM dim_date)
    FROM fact_transit_performance
    UNION ALL
    SELECT 'fact_transit_performance', 'route_id', route_id, route_id NOT IN (SELECT route_id FROM dim_route)
    FROM fact_transit_performance
    UNION ALL
    SELECT 'fact_transit_performance', 'grain', (date_hour, route_id)::VARCHAR,
           count(*) OVER (PARTITION BY date_hour, route_id) > 1
    FROM fact_transit_performance
    UNION ALL
    SELECT 'fact_incident_trends', 'date', date, date NOT IN (SELECT date FROM dim_date)
    FROM fact_incident_trends
    UNION ALL
    SELECT 'fact_incident_trends', 'neighborhood', neighborhood,
           neighborhood NOT IN (SELECT neighborhood FROM dim_neighborhood)
    FROM fact_incident_trends
    UNION ALL
    SELECT 'fact_incident_trends', 'grain', (date, neighborhood, service_name)::VARCHAR,
           count(*) OVER (PARTITION BY date, neighborhood, service_name) > 1
    FROM fact_incident_trends
)
SELECT fact, check_name, count(*) AS checked_rows, count(*) FILTER (fails) AS failing_rows,
       count(DISTINCT value) FILTER (fails) AS failing_values
FROM verdicts
GROUP BY ALL
