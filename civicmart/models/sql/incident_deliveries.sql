-- One version for each request and delivery time.
-- uses: incident_versions
SELECT DISTINCT ON (service_request_id, ingested_at) * EXCLUDE (record)
FROM incident_versions
WHERE service_request_id IS NOT NULL
ORDER BY ALL DESC
