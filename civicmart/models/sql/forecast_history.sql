-- Every forecast delivered for every hour.
-- uses: weather_versions
SELECT * FROM weather_versions WHERE recorded_at IS NOT NULL
