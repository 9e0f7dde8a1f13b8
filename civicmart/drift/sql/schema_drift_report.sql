-- The fields that were added, retyped or missing, per feed and day.
-- uses: payload_values
WITH sent AS (SELECT *, ingested_at::DATE AS ingest_date FROM payload_values WHERE kind != 'null')
SELECT feed, ingest_date, field_path, if(expected.kind IS NULL, 'added', 'retyped') AS drift,
       count(*) AS drifted_values, count(DISTINCT snapshot) AS snapshots
FROM sent
LEFT JOIN expected_fields AS expected USING (feed, field_path)
WHERE coalesce(sent.kind != expected.kind, sent.kind IN ('string', 'number', 'boolean'))
GROUP BY ALL
UNION ALL
SELECT *, 'missing', 0, 0
FROM (
    SELECT feed, ingested_at::DATE, field_path FROM snapshots JOIN expected_fields USING (feed)
    EXCEPT
    SELECT feed, ingest_date, field_path FROM sent
)
