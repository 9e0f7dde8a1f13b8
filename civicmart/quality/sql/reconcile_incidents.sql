-- Staging against the provider's list, per request date.
-- uses: stg_incidents
WITH listed AS (
    SELECT DISTINCT ON (service_request_id) *
    FROM provider_requests
    WHERE service_request_id IS NOT NULL
    ORDER BY updated_datetime DESC, row_id DESC
), matched AS (
    SELECT if(row_id IS NULL, staged.requested_datetime, listed.requested_datetime)::DATE AS request_date,
           row_id IS NOT NULL AS is_listed,
           ingested_at IS NOT NULL AS is_staged,
           lower(status) IS NOT DISTINCT FROM lower(status_description) AS agrees
    FROM listed
    FULL JOIN stg_incidents AS staged USING (service_request_id)
)
SELECT request_date,
       count(*) FILTER (is_listed AND is_staged AND agrees) AS same_status,
       count(*) FILTER (is_listed AND is_staged AND NOT agrees) AS stale_status,
       count(*) FILTER (NOT is_staged) AS never_pulled,
       count(*) FILTER (NOT is_listed) AS not_at_provider
FROM matched
GROUP BY ALL
