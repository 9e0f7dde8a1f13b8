-- The ids that the provider lists more than once.
SELECT service_request_id, count(*) AS occurrences, min(row_id) AS first_row_id, max(row_id) AS last_row_id,
       count(DISTINCT status_description) AS statuses
FROM provider_requests
WHERE service_request_id IS NOT NULL
GROUP BY ALL
HAVING occurrences > 1
