-- What each feed stored per day.
-- uses: snapshots
SELECT feed, ingested_at::DATE AS ingest_date, count(*) AS snapshots, count(DISTINCT raw_data) AS distinct_payloads,
       sum(strlen(raw_data))::BIGINT AS payload_bytes,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM snapshots
GROUP BY ALL
