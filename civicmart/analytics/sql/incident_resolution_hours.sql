-- The incident fact with its mean resolution time.
-- uses: stg_incidents
WITH closings AS (
    SELECT service_request_id, min(try_cast(record ->> 'updated_datetime' AS TIMESTAMPTZ)) AS closed_at
    FROM incident_versions
    WHERE status ILIKE 'closed'
      AND (record ->> 'updated_datetime') SIMILAR TO '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,3})?'
    GROUP BY ALL
)
SELECT requested_datetime::DATE AS date, neighborhood, service_name, count(*) AS incident_count,
       avg((epoch_us(closed_at) - epoch_us(requested_datetime)) / 3.6e9)
           FILTER (status ILIKE 'closed' AND closed_at >= requested_datetime) AS avg_resolution_hours,
       count(*) FILTER (status NOT ILIKE 'closed') AS open_count,
       count(*) FILTER (status ILIKE 'closed') AS closed_count
FROM stg_incidents
LEFT JOIN closings USING (service_request_id)
WHERE neighborhood IS NOT NULL
GROUP BY ALL
