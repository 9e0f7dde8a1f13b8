-- A stream that has caught up equals the batch model.
-- uses: stg_transit
SELECT * FROM stg_transit
