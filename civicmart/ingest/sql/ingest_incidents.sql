-- The pulls that land, with their record counts.
-- uses: landed_responses
SELECT ingested_at, source, raw_data,
       try(if(json_type(raw_data) = 'ARRAY', json_array_length(raw_data)::BIGINT, NULL)) AS record_count,
       record_count IS NOT DISTINCT FROM 50000 AS maybe_truncated
FROM landed_responses
WHERE feed = 'incidents'
