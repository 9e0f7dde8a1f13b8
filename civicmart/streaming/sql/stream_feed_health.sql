-- Each feed's responses per sliding hour.
-- uses: checked_responses
SELECT feed, window_start, count(*) AS responses, count(*) FILTER (reason IS NULL) AS landed,
       count(*) FILTER (reason = 'bad_status') AS bad_status,
       count(*) FILTER (reason = 'bad_encoding') AS bad_encoding,
       count(*) FILTER (reason = 'bad_json') AS bad_json
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, fetched_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM checked_responses
)
GROUP BY ALL
