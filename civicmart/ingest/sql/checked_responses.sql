-- Every response with its decoded text, and the reason why it cannot land, if any.
SELECT *,
       regexp_replace(try(decode(body)), '^\x{FEFF}', '') AS text,
       CASE WHEN status_code IS DISTINCT FROM 200 THEN 'bad_status'
            WHEN body IS NOT NULL AND text IS NULL THEN 'bad_encoding'
            WHEN json_valid(text) IS NOT TRUE THEN 'bad_json' END AS reason
FROM feed_responses
