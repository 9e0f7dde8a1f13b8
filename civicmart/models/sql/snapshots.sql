-- The three raw tables together. doc is the payload, or null if that is no JSON.
SELECT *, CASE WHEN json_valid(raw_data) THEN raw_data::JSON END AS doc
FROM (
    SELECT 'weather' AS feed, * FROM raw_weather
    UNION ALL SELECT 'transit', * FROM raw_transit
    UNION ALL SELECT 'incidents', * FROM raw_incidents
)
