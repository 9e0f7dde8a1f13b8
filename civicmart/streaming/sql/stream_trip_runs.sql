-- Each trip's runs of reports.
-- uses: stg_transit
WITH gaps AS (
    SELECT *, epoch(recorded_at) - epoch(lag(recorded_at) OVER (PARTITION BY trip_id ORDER BY recorded_at)) AS gap
    FROM (SELECT DISTINCT trip_id, recorded_at FROM stg_transit WHERE recorded_at IS NOT NULL)
)
SELECT trip_id, min(recorded_at) AS first_report, max(recorded_at) AS last_report, count(*) AS reports
FROM (SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY trip_id ORDER BY recorded_at) AS run FROM gaps)
GROUP BY trip_id, run
