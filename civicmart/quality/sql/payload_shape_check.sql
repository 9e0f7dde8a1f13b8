-- The top-level shape of every snapshot.
-- uses: snapshots
SELECT feed, ingested_at,
       CASE WHEN doc IS NULL THEN 'not_json'
            WHEN feed = 'weather' AND NOT json_keys(doc) @> ['current_weather', 'hourly'] THEN 'missing_fields'
            WHEN feed = 'transit' AND json_type(doc, '$.Entities') IS DISTINCT FROM 'ARRAY' THEN 'entities_not_array'
            WHEN feed = 'incidents' AND json_type(doc) != 'ARRAY' THEN 'not_array'
            WHEN feed = 'incidents' AND json_array_length(doc) = 0 THEN 'empty' END AS problem,
       CASE WHEN problem IS NULL THEN 'ok' WHEN problem = 'empty' THEN 'warning' ELSE 'failed' END AS verdict
FROM snapshots
