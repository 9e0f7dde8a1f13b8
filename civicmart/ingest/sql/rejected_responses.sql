-- The responses that cannot land.
-- uses: checked_responses
SELECT response_id, feed, fetched_at, status_code, reason, left(text, 500) AS excerpt
FROM checked_responses
WHERE reason IS NOT NULL
