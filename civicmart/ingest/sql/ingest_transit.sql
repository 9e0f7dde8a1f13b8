-- The trip updates that land.
-- uses: landed_responses
SELECT ingested_at, source, raw_data FROM landed_responses WHERE feed = 'transit'
