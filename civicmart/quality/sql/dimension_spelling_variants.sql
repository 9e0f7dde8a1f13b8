-- The routes and neighborhoods that are another spelling of a more frequent one.
-- uses: stg_transit, stg_incidents
WITH spellings AS (
    SELECT 'dim_route' AS dimension, route_id AS variant, count(*) AS row_count FROM stg_transit GROUP BY ALL
    UNION ALL
    SELECT 'dim_neighborhood', neighborhood, count(*) FROM stg_incidents GROUP BY ALL
)
SELECT dimension, variant, first_value(variant) OVER alike AS usual_spelling, row_count
FROM spellings
WINDOW alike AS (
    PARTITION BY dimension, regexp_replace(lower(trim(variant, ' ')), '^0+(.)', '\1') ORDER BY row_count DESC, variant
)
QUALIFY variant != usual_spelling
