-- Every element of every pull.
-- uses: snapshots
SELECT json_value(record, '$.service_request_id') ->> '$' AS service_request_id,
       (json_value(record, '$.requested_datetime') ->> '$')::TIMESTAMPTZ AS requested_datetime,
       json_value(record, '$.status_description') ->> '$' AS status,
       json_value(record, '$.service_name') ->> '$' AS service_name,
       json_value(record, '$.agency_responsible') ->> '$' AS agency_responsible,
       json_value(record, '$.address') ->> '$' AS address,
       if((record ->> 'lat') SIMILAR TO '[-+.\deE ]+', try_cast(record ->> 'lat' AS DOUBLE), NULL) AS latitude,
       if((record ->> 'long') SIMILAR TO '[-+.\deE ]+', try_cast(record ->> 'long' AS DOUBLE), NULL) AS longitude,
       json_value(record, '$.neighborhoods_sffind_boundaries') ->> '$' AS neighborhood,
       json_value(record, '$.source') ->> '$' AS source,
       ingested_at,
       record
FROM (SELECT ingested_at, unnest(json_extract(doc, '$[*]')) AS record FROM snapshots WHERE feed = 'incidents')
