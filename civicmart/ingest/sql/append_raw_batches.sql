-- The verdict on each offered batch.
SELECT batch_id, feed, count(*) AS offered_rows,
       count(*) FILTER (
           ingested_at IS NULL OR source IS NULL OR raw_data IS NULL OR feed NOT IN ('weather', 'transit', 'incidents')
       ) AS invalid_rows,
       if(invalid_rows = 0, offered_rows, 0) AS stored_rows
FROM append_batches
GROUP BY batch_id, feed
