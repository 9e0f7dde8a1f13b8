-- The correlation between daily rain and each service's daily requests.
-- uses: stg_weather, stg_incidents
WITH requests AS (
    SELECT requested_datetime::DATE AS date, service_name, count(*) AS n FROM stg_incidents GROUP BY ALL
), studied AS (
    SELECT recorded_at::DATE AS date, sum(precipitation_mm::DECIMAL(18, 6)) AS rain
    FROM stg_weather
    WHERE date IN (SELECT date FROM requests)
    GROUP BY ALL
    HAVING count(precipitation_mm) = 24
), series AS (
    SELECT *, unnest((SELECT list(DISTINCT service_name) FROM requests JOIN studied USING (date))) AS service_name
    FROM studied
)
SELECT service_name, count(*) AS days, sum(n)::BIGINT AS incident_count,
       if(min(rain) < max(rain) AND min(coalesce(n, 0)) < max(n), corr(rain, coalesce(n, 0)), NULL) AS correlation
FROM series
LEFT JOIN requests USING (date, service_name)
WHERE service_name IS NOT NULL
GROUP BY ALL
