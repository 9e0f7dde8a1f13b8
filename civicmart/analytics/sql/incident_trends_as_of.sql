-- The groups of the incident fact that later pulls restated.
-- uses: stg_incidents
WITH past AS (
    SELECT DISTINCT ON (service_request_id) *
    FROM incident_deliveries
    WHERE ingested_at <= TIMESTAMPTZ '2026-12-20 12:00:00+00'
    ORDER BY ingested_at DESC
)
SELECT requested_datetime::DATE AS date, neighborhood, service_name,
       count(*) FILTER (is_past) AS count_then, count(*) FILTER (NOT is_past) AS count_now,
       count(*) FILTER (is_past AND status ILIKE 'closed') AS closed_then,
       count(*) FILTER (NOT is_past AND status ILIKE 'closed') AS closed_now
FROM (SELECT *, true AS is_past FROM past UNION ALL SELECT *, false FROM stg_incidents)
WHERE neighborhood IS NOT NULL
GROUP BY ALL
HAVING count_then != count_now OR closed_then != closed_now
