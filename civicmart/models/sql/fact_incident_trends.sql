-- Total, open and closed requests per day, neighborhood and service.
-- uses: stg_incidents
SELECT requested_datetime::DATE AS date, neighborhood, service_name, count() AS incident_count,
       NULL::DOUBLE AS avg_resolution_hours,
       count() FILTER (status NOT ILIKE 'closed') AS open_count,
       count() FILTER (status ILIKE 'closed') AS closed_count
FROM stg_incidents
GROUP BY ALL
HAVING neighborhood IS NOT NULL
