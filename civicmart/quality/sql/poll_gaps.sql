-- The runs of scheduled polls that stored nothing.
-- uses: snapshots
WITH covered AS (
    SELECT DISTINCT feed, if(feed = 'incidents', 86400, 900) AS seconds,
           floor((epoch(ingested_at) - 7200) / seconds)::BIGINT * seconds + 7200 AS slot
    FROM snapshots
)
SELECT feed, to_timestamp(slot + seconds) AS gap_start, to_timestamp(next_slot) AS gap_end,
       (next_slot - slot) // seconds - 1 AS missed_slots
FROM (SELECT *, lead(slot) OVER (PARTITION BY feed ORDER BY slot) AS next_slot FROM covered)
WHERE missed_slots > 0
