-- The documented key that each unknown key most likely replaces.
-- uses: incident_versions
WITH entries AS (
    SELECT number, member.key, member.value ->> '$' AS value,
           '[].' || member.key IN (SELECT field_path FROM expected_fields WHERE feed = 'incidents') AS is_known
    FROM (SELECT record, row_number() OVER () AS number FROM incident_versions), json_each(record) AS member
    WHERE json_type(record) = 'OBJECT' AND member.type = 'VARCHAR'
), known AS (
    SELECT DISTINCT key, value FROM entries WHERE is_known
), unknown AS (
    SELECT DISTINCT key AS new_key, value FROM entries WHERE NOT is_known
), together AS (
    SELECT DISTINCT one.key AS new_key, other.key
    FROM entries AS one JOIN entries AS other USING (number)
    WHERE NOT one.is_known
), best AS (
    SELECT DISTINCT ON (new_key) new_key, key, count(*) AS shared
    FROM unknown JOIN known USING (value) ANTI JOIN together USING (new_key, key)
    GROUP BY ALL
    ORDER BY shared DESC, key
)
SELECT new_key, count(*) AS distinct_values, if(2 * shared >= count(*), key, NULL) AS suggested_key,
       if(2 * shared >= count(*), shared / count(*), NULL) AS overlap
FROM unknown
LEFT JOIN best USING (new_key)
GROUP BY new_key, key, shared
