-- The transit fact with its calendar and route attributes.
-- uses: fact_transit_performance, dim_date, dim_route
SELECT fact.*, day_of_week, is_weekend, is_rush_hour, first_seen AS route_first_seen, last_seen AS route_last_seen
FROM fact_transit_performance AS fact
LEFT JOIN dim_date USING (date_hour)
LEFT JOIN dim_route USING (route_id)
