-- Every path and kind that each feed has sent.
-- uses: payload_values
SELECT feed, field_path, kind, count(*) AS occurrences, count(DISTINCT snapshot) AS snapshots,
       min(ingested_at) AS first_seen, max(ingested_at) AS last_seen
FROM payload_values
GROUP BY ALL
