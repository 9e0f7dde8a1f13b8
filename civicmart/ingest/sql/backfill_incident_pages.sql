-- The records of every page of the backfill.
SELECT TIMESTAMPTZ '2027-01-08 02:00:00+00' + to_seconds(number // 50000) AS ingested_at, number % 50000 AS position,
       service_request_id, strftime(requested_datetime, '%Y-%m-%dT%H:%M:%S.%g') AS requested_text, address
FROM (SELECT *, row_number() OVER (ORDER BY row_id) - 1 AS number FROM provider_requests)
