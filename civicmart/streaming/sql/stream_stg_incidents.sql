-- A stream that has caught up equals the batch model.
-- uses: stg_incidents
SELECT * FROM stg_incidents
