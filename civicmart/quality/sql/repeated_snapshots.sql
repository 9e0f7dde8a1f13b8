-- New, replayed and doubly stored snapshots per feed and day.
-- uses: snapshots
SELECT feed, ingested_at::DATE AS ingest_date, count(*) AS snapshots,
       count(*) FILTER (nth_ever = 1) AS new_payloads,
       count(*) FILTER (nth_ever > 1 AND nth_ever = first_of_moment) AS replays,
       count(*) FILTER (nth_ever > first_of_moment) AS copies
FROM (
    SELECT *, row_number() OVER payload AS nth_ever, rank() OVER payload AS first_of_moment
    FROM snapshots
    WINDOW payload AS (PARTITION BY feed, raw_data ORDER BY ingested_at)
)
GROUP BY ALL
