-- A stream that has caught up equals the batch model.
-- uses: stg_weather
SELECT * FROM stg_weather
