-- A stream that has caught up equals the batch model.
-- uses: dim_stop
SELECT * FROM dim_stop
