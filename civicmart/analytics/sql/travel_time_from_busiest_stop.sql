-- The shortest riding times, found by extending paths until none gets shorter.
-- uses: passages
WITH RECURSIVE links AS (
    SELECT from_stop_id, to_stop_id, list(run ORDER BY run)[(count(*) + 1) // 2] AS cost
    FROM passages
    WHERE run > 0
    GROUP BY ALL
), origin AS (
    SELECT stop_id FROM stop_arrivals GROUP BY ALL ORDER BY count(*) DESC, stop_id LIMIT 1
), reached(stop_id, travel_seconds) USING KEY (stop_id) AS (
    SELECT stop_id, 0::BIGINT FROM origin
    UNION ALL
    SELECT to_stop_id, min(reached.travel_seconds + cost)
    FROM reached
    JOIN links ON from_stop_id = reached.stop_id
    LEFT JOIN recurring.reached AS known ON known.stop_id = to_stop_id
    WHERE known.stop_id IS NULL OR reached.travel_seconds + cost < known.travel_seconds
    GROUP BY to_stop_id
)
SELECT stop_id, (SELECT stop_id FROM origin) AS origin_stop_id, travel_seconds FROM reached
