-- Each document's log10 probability under the add-one unigram model of the documents that are not held out.
WITH tokens AS (
    SELECT doc_id, held_out, unnest(regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') || ['']) AS token
    FROM (
        SELECT doc_id, doc_id IN (SELECT doc_id FROM held_out_ids) AS held_out,
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
        FROM documents
    )
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (train_tokens + kinds + 1))) AS base_score
FROM tokens
LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens
