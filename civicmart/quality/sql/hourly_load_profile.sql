-- Every hour from the first delivery to the last, with its calendar attributes and its snapshots.
-- uses: snapshots
WITH hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min(ingested_at)), max(ingested_at), INTERVAL 1 HOUR)) AS moment
    FROM snapshots
)
SELECT moment AS date_hour, moment::DATE AS date, hour(moment) AS hour, dayname(moment) AS day_of_week,
       isodow(moment) AS day_of_week_num, isodow(moment) IN (6, 7) AS is_weekend, month(moment) AS month,
       year(moment) AS year, hour(moment) IN (7, 8, 9, 16, 17, 18, 19) AS is_rush_hour,
       count(*) FILTER (feed = 'weather') AS weather_snapshots,
       count(*) FILTER (feed = 'transit') AS transit_snapshots,
       count(*) FILTER (feed = 'incidents') AS incidents_snapshots
FROM hours
LEFT JOIN snapshots ON date_trunc('hour', ingested_at) = moment
GROUP BY moment
