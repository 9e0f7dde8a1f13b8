-- Each route's unbroken stretches of bad hours.
-- uses: fact_transit_performance
WITH bad AS (
    SELECT *, epoch(date_hour) - epoch(lag(date_hour) OVER (PARTITION BY route_id ORDER BY date_hour)) AS gap
    FROM fact_transit_performance
    WHERE route_id IS NOT NULL AND date_hour IS NOT NULL AND on_time_pct < 50
)
SELECT route_id, min(date_hour) AS first_hour, max(date_hour) AS last_hour, count(*) AS hours,
       sum(stop_update_count)::BIGINT AS stop_update_count, max(max_delay_seconds) AS max_delay_seconds
FROM (SELECT *, count(*) FILTER (gap != 3600) OVER (PARTITION BY route_id ORDER BY date_hour) AS spell FROM bad)
GROUP BY route_id, spell
