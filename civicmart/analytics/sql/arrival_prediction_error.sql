-- The error of earlier predictions against the last, by route and lead time.
-- uses: stop_arrivals
SELECT route_id, floor((epoch(early.arrival_at) - epoch(early.recorded_at)) / 300)::BIGINT * 5 AS lead_minutes,
       count(*) AS predictions,
       avg(epoch(early.arrival_at) - epoch(final.arrival_at)) AS avg_error_seconds,
       avg(abs(epoch(early.arrival_at) - epoch(final.arrival_at))) AS avg_abs_error_seconds
FROM (SELECT DISTINCT trip_id, start_date, stop_sequence, recorded_at, arrival_at FROM complete_predictions) AS early
JOIN stop_arrivals AS final USING (trip_id, start_date, stop_sequence)
WHERE early.recorded_at < final.recorded_at
GROUP BY ALL
