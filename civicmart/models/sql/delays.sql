-- The stop updates that have an arrival delay. points is 20,000 if on time, so that
-- (sum(points) + n) // (2 * n) is the percentage in hundredths, rounded half up without any float.
-- uses: stg_transit
SELECT *,
       arrival_delay_seconds AS delay,
       date_trunc('hour', recorded_at) AS date_hour,
       if(delay BETWEEN -60 AND 300, 20000, 0) AS points
FROM stg_transit
WHERE delay IS NOT NULL
