-- How the scheduled runs ended, per feed and day.
-- uses: checked_responses
SELECT feed, run_date, count(*) AS runs, sum(attempts)::BIGINT AS attempts,
       count(*) FILTER (first_good > 0) AS first_try_runs,
       count(*) FILTER (first_good = 0 AND good > 0) AS recovered_runs,
       count(*) FILTER (good = 0) AS failed_runs,
       count(*) FILTER (good > 1) AS double_landed_runs
FROM (
    SELECT feed, run_id, min(scheduled_at)::DATE AS run_date, count(*) AS attempts,
           count(*) FILTER (reason IS NULL) AS good, count(*) FILTER (reason IS NULL AND attempt = 1) AS first_good
    FROM checked_responses
    GROUP BY ALL
)
GROUP BY ALL
