-- A summary of every incident pull.
-- uses: snapshots
SELECT ingested_at,
       if(json_type(doc) = 'ARRAY', json_array_length(doc)::BIGINT, NULL) AS record_count,
       record_count IS NOT DISTINCT FROM 50000 AS maybe_truncated,
       json_value(doc, '$[0].service_request_id') ->> '$' AS first_request_id,
       json_value(doc, '$[0].service_name') ->> '$' AS first_service_name,
       json_value(doc, '$[0].status_description') ->> '$' AS first_status,
       json_value(doc, '$[0].requested_datetime') ->> '$' AS first_requested_text,
       json_value(doc, '$[0].neighborhoods_sffind_boundaries') ->> '$' AS first_neighborhood
FROM snapshots
WHERE feed = 'incidents'
