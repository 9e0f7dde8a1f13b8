-- The responses that land, as raw rows.
-- uses: checked_responses
SELECT response_id, feed, fetched_at AS ingested_at, source, text AS raw_data
FROM checked_responses
JOIN (VALUES ('weather', 'open_meteo'), ('transit', '511_transit'), ('incidents', 'sf_311')) AS tags(feed, source)
    USING (feed)
WHERE reason IS NULL
