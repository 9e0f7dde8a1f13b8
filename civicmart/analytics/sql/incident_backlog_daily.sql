-- The requests opened, closed and waiting per neighborhood and day.
WITH spans AS (
    SELECT neighborhoods_sffind_boundaries AS neighborhood, requested_datetime::DATE AS opens,
           if(status_description ILIKE 'closed', greatest(opens, updated_datetime::DATE), NULL) AS closes
    FROM provider_requests
    WHERE neighborhood IS NOT NULL AND opens IS NOT NULL
), days AS (
    SELECT neighborhood, unnest(generate_series(min(opens), max(coalesce(closes, opens)), INTERVAL 1 DAY))::DATE AS date
    FROM spans
    GROUP BY neighborhood
)
SELECT neighborhood, date, count(*) FILTER (opens = date) AS opened, count(*) FILTER (closes = date) AS closed,
       count(*) FILTER (opens <= date) - count(*) FILTER (closes <= date) AS backlog
FROM days
JOIN spans USING (neighborhood)
GROUP BY ALL
