-- The last prediction of each call.
-- uses: complete_predictions
SELECT DISTINCT ON (trip_id, start_date, stop_sequence) * EXCLUDE (ingested_at)
FROM complete_predictions
ORDER BY recorded_at DESC, ingested_at DESC, route_id DESC, direction_id DESC, stop_id DESC, arrival_at DESC,
         arrival_delay_seconds DESC
