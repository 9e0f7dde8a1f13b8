-- Each request's periods of unchanged status and agency.
-- uses: incident_deliveries
WITH changes AS (
    SELECT service_request_id, status, agency_responsible, ingested_at AS valid_from
    FROM incident_deliveries
    QUALIFY [status, agency_responsible] IS DISTINCT FROM
            lag([status, agency_responsible]) OVER (PARTITION BY service_request_id ORDER BY ingested_at)
)
SELECT service_request_id, row_number() OVER request AS period_number, status, agency_responsible, valid_from,
       lead(valid_from) OVER request AS valid_to
FROM changes
WINDOW request AS (PARTITION BY service_request_id ORDER BY valid_from)
