-- Each stop's network, found by passing the smallest stop id along links until nothing changes.
-- uses: stg_transit
WITH RECURSIVE visits AS (
    SELECT DISTINCT trip_id, stop_id FROM stg_transit WHERE stop_id IS NOT NULL
), links AS (
    SELECT DISTINCT one.stop_id, other.stop_id AS next_stop FROM visits AS one JOIN visits AS other USING (trip_id)
), labelled(stop_id, network_id) USING KEY (stop_id) AS (
    SELECT DISTINCT stop_id, stop_id FROM visits
    UNION ALL
    SELECT next_stop, min(labelled.network_id)
    FROM labelled
    JOIN links USING (stop_id)
    JOIN recurring.labelled AS known ON known.stop_id = next_stop
    WHERE labelled.network_id < known.network_id
    GROUP BY next_stop
)
SELECT *, count(*) OVER (PARTITION BY network_id) AS network_stops FROM labelled
