-- Every JSON value below the root of every snapshot, with its field path and kind, found level by level.
-- uses: snapshots
WITH RECURSIVE nodes AS (
    SELECT feed, ingested_at, row_number() OVER () AS snapshot, NULL::VARCHAR AS field_path, doc AS value
    FROM snapshots
    UNION ALL
    SELECT feed, ingested_at, snapshot, if(key IS NULL, concat(field_path, '[]'), concat_ws('.', field_path, key)), part
    FROM (
        SELECT * EXCLUDE (value), unnest(json_keys(value)) AS key,
               unnest(json_extract(value, '$.*') || json_extract(value, '$[*]')) AS part
        FROM nodes
        WHERE json_type(value) IN ('OBJECT', 'ARRAY')
    )
)
SELECT * EXCLUDE (value),
       CASE WHEN json_type(value) = 'VARCHAR' THEN 'string'
            WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_type(value)) END AS kind
FROM nodes
WHERE field_path IS NOT NULL
