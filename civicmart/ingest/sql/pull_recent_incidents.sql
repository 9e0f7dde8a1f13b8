-- The records of the daily pull.
SELECT row_number() OVER (ORDER BY row_id) - 1 AS position, service_request_id,
       strftime(requested_datetime, '%Y-%m-%dT%H:%M:%S.%g') AS requested_text, status_notes,
       count(*) OVER () >= 50000 AS maybe_truncated
FROM provider_requests
WHERE requested_datetime >= TIMESTAMPTZ '2027-01-06 02:00:00+00'
QUALIFY position < 50000
