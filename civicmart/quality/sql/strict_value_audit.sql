-- The values in offered payloads that would fail staging.
WITH fields(feed, field_path, list_path, inner_path, layout) AS (
    VALUES ('weather', 'hourly.time[]', '$.hourly.time', '$', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d'),
           ('transit', 'Entities[].TripUpdate.Timestamp', '$.Entities', '$.TripUpdate.Timestamp', '[+-]?\d+'),
           ('incidents', '[].requested_datetime', '$', '$.requested_datetime',
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,3})?')
    UNION ALL
    SELECT 'weather', 'hourly.' || key || '[]', '$.hourly.' || key, '$', '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
    FROM unnest(['temperature_2m', 'precipitation', 'wind_speed_10m', 'relative_humidity_2m']) AS measures(key)
), elements AS (
    SELECT * EXCLUDE (doc, items), unnest(items) AS item, unnest(range(len(items))) AS position,
           json_array_length(doc, '$.hourly.time') AS hours
    FROM (
        SELECT * EXCLUDE (raw_data), try(raw_data::JSON) AS doc,
               json_extract(json_extract(doc, list_path), '$[*]') AS items
        FROM append_batches
        JOIN fields USING (feed)
    )
)
SELECT batch_id, feed, ingested_at, field_path, position, json_value(item, inner_path) ->> '$' AS value_text
FROM elements
WHERE (feed != 'weather' OR position < hours)
  AND value_text IS NOT NULL
  AND (value_text NOT SIMILAR TO layout OR (layout LIKE '%T%' AND try_cast(value_text AS TIMESTAMP) IS NULL))
