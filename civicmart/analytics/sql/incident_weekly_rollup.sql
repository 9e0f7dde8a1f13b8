-- The incident fact by week, with subtotals.
-- uses: fact_incident_trends
SELECT CASE grouping(week_start, neighborhood, service_name)
           WHEN 0 THEN 'service' WHEN 1 THEN 'neighborhood' WHEN 3 THEN 'week' ELSE 'total' END AS grain,
       week_start, neighborhood, service_name, sum(incident_count)::BIGINT AS incident_count,
       sum(open_count)::BIGINT AS open_count, sum(closed_count)::BIGINT AS closed_count
FROM (SELECT *, date_trunc('week', date)::DATE AS week_start FROM fact_incident_trends)
GROUP BY ROLLUP (week_start, neighborhood, service_name)
HAVING count(*) > 0
