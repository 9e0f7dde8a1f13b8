-- The documents without the lines that more than 1% of their source's documents, and at least three, hold.
WITH lines AS (
    SELECT DISTINCT doc_id, source, trim(unnest(string_split(text, chr(10))), E' \t\r\f' || chr(11)) AS line
    FROM documents
), frequent AS (
    SELECT source, line
    FROM lines
    WHERE line != ''
    GROUP BY source, line
    HAVING count(*) >= 3
       AND count(*) / (SELECT count(*) FROM documents WHERE documents.source IS NOT DISTINCT FROM lines.source) > 0.01
), cleaned AS (
    SELECT documents.*, string_split(text, chr(10)) AS every,
           [line FOR line IN every IF list_contains(listed, trim(line, E' \t\r\f' || chr(11))) IS NOT TRUE] AS kept
    FROM documents
    LEFT JOIN (SELECT source AS site, list(line) AS listed FROM frequent GROUP BY source)
        ON site IS NOT DISTINCT FROM source
)
SELECT doc_id, array_to_string(kept, chr(10)) AS text, lang, source, length(array_to_string(kept, chr(10))) AS n_chars,
       coalesce(len(every) - len(kept), 0) AS n_lines_dropped
FROM cleaned
