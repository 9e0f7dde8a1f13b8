-- A stream that has caught up equals the batch model.
-- uses: fact_incident_trends
SELECT * FROM fact_incident_trends
