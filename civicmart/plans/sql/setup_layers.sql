-- The raw tables after setup.
-- uses: snapshots
SELECT feed, 'ingested_at,source,raw_data' AS column_names, count(ingested_at) AS row_count,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM (VALUES ('weather'), ('transit'), ('incidents')) AS feeds(feed)
LEFT JOIN snapshots USING (feed)
GROUP BY ALL
