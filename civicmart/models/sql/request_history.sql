-- Every delivered version of every service request.
-- uses: incident_versions
SELECT * EXCLUDE (record) FROM incident_versions WHERE service_request_id IS NOT NULL
