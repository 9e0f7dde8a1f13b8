-- The rides from each call to the next.
-- uses: stop_arrivals
SELECT earlier.route_id, earlier.stop_id AS from_stop_id, later.stop_id AS to_stop_id,
       (epoch(later.arrival_at) - epoch(earlier.arrival_at))::BIGINT AS run,
       later.arrival_delay_seconds - earlier.arrival_delay_seconds AS gain
FROM stop_arrivals AS earlier
JOIN stop_arrivals AS later USING (trip_id, start_date)
WHERE later.stop_sequence = earlier.stop_sequence + 1
