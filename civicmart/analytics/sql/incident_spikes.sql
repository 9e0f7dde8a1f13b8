-- The days far above a neighborhood's previous four weeks.
WITH days AS (
    SELECT neighborhoods_sffind_boundaries AS neighborhood, requested_datetime::DATE AS date, count(*) AS n
    FROM provider_requests
    GROUP BY ALL
), judged AS (
    SELECT day.*, sum(if(past.date >= day.date - 28, past.n, 0)) AS before
    FROM days AS day
    JOIN days AS past ON past.neighborhood = day.neighborhood AND past.date < day.date
    GROUP BY ALL
    HAVING min(past.date) <= min(day.date) - 28
)
SELECT neighborhood, date, n AS incident_count, before / 28 AS baseline FROM judged WHERE n >= 3 AND 28 * n > 3 * before
