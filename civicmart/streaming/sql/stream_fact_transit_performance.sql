-- A stream that has caught up equals the batch model.
-- uses: fact_transit_performance
SELECT * FROM fact_transit_performance
