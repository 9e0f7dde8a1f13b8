-- The raw tables once the stream has caught up.
-- uses: landed_responses
SELECT * EXCLUDE (response_id) FROM landed_responses
