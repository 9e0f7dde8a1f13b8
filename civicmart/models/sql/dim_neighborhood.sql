-- Every neighborhood, with its centroid and its number of requests.
-- uses: stg_incidents
SELECT neighborhood, favg(latitude) AS avg_latitude, favg(longitude) AS avg_longitude, count() AS incident_count
FROM stg_incidents
GROUP BY ALL
HAVING neighborhood IS NOT NULL
