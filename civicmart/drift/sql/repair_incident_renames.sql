-- Incident staging with four renamed keys taken into account.
-- uses: incident_versions
WITH stand_ins AS (
    SELECT * EXCLUDE (record),
           [status, agency_responsible, neighborhood, source] AS own,
           [json_value(record, '$.' || key) ->> '$' FOR key IN ['case_state', 'handled_by', 'area_name', 'intake']]
               AS other
    FROM incident_versions
    WHERE service_request_id IS NOT NULL
), filled AS (
    SELECT * EXCLUDE (own, other) REPLACE (
               coalesce(own[1], other[1]) AS status, coalesce(own[2], other[2]) AS agency_responsible,
               coalesce(own[3], other[3]) AS neighborhood, coalesce(own[4], other[4]) AS source
           ),
           len([i FOR i IN [1, 2, 3, 4] IF own[i] IS NULL AND other[i] IS NOT NULL]) AS repaired_fields
    FROM stand_ins
)
SELECT DISTINCT ON (service_request_id) *
FROM filled
ORDER BY ingested_at DESC, requested_datetime DESC, status DESC, service_name DESC, agency_responsible DESC,
         address DESC, latitude DESC, longitude DESC, neighborhood DESC, source DESC, repaired_fields
