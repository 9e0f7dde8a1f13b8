-- Each neighborhood's three most requested services.
-- uses: stg_incidents
SELECT neighborhood, row_number() OVER (PARTITION BY neighborhood ORDER BY count(*) DESC, service_name) AS place,
       service_name, count(*) AS incident_count,
       count(*) / sum(count(*)) OVER (PARTITION BY neighborhood) AS local_share,
       sum(count(*)) OVER (PARTITION BY service_name) / sum(count(*)) OVER () AS city_share
FROM stg_incidents
WHERE neighborhood IS NOT NULL AND service_name IS NOT NULL
GROUP BY neighborhood, service_name
QUALIFY place <= 3
