-- What the archives must hold: each page's payload, stored once among equal ones of at least 1000 bytes.
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY html) AS original,
           strlen(payload) >= 1000 AND page_id IS DISTINCT FROM original AS revisits
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       IF(revisits, 'revisit', 'response') AS record_type, IF(revisits, original, NULL) AS refers_to
FROM payloads
