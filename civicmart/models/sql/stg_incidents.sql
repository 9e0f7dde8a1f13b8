-- The latest version of each service request.
-- uses: incident_deliveries
SELECT DISTINCT ON (service_request_id) * FROM incident_deliveries ORDER BY ingested_at DESC
