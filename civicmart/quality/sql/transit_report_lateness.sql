-- First and repeated deliveries of trip reports, by lateness.
-- uses: transit_versions
WITH deliveries AS (
    SELECT ingested_at, floor((epoch_us(ingested_at) - epoch_us(recorded_at)) / 1e6)::BIGINT AS seconds,
           ingested_at = min(ingested_at) OVER (PARTITION BY trip_id, recorded_at) AS is_first
    FROM (SELECT DISTINCT trip_id, recorded_at, ingested_at FROM transit_versions)
    WHERE trip_id IS NOT NULL AND recorded_at IS NOT NULL
)
SELECT ingested_at::DATE AS ingest_date,
       CASE WHEN seconds < 0 THEN 'early' WHEN seconds < 900 THEN 'under_15m' WHEN seconds < 3600 THEN 'under_1h'
            WHEN seconds < 86400 THEN 'under_1d' ELSE 'longer' END AS lag_band,
       count(*) FILTER (is_first) AS first_deliveries, count(*) FILTER (NOT is_first) AS redeliveries,
       max(seconds) AS max_lag_seconds
FROM deliveries
GROUP BY ALL
