-- The incident fact with its calendar and neighborhood attributes.
-- uses: fact_incident_trends, dim_date, dim_neighborhood
SELECT fact.*, day_of_week, is_weekend, avg_latitude, avg_longitude,
       dim_neighborhood.incident_count AS neighborhood_incident_count
FROM fact_incident_trends AS fact
LEFT JOIN dim_date ON dim_date.date_hour = fact.date::TIMESTAMPTZ
LEFT JOIN dim_neighborhood USING (neighborhood)
