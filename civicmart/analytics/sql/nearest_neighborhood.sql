-- The nearest centroid to each request without a neighborhood, by trying them all.
-- uses: located_incidents, dim_neighborhood
WITH centroids AS (
    SELECT neighborhood AS nearest, radians(avg_latitude) AS phi, radians(avg_longitude) AS lam
    FROM dim_neighborhood
    WHERE abs(avg_latitude) <= 90 AND abs(avg_longitude) <= 180 AND (avg_latitude != 0 OR avg_longitude != 0)
), placed AS (
    SELECT DISTINCT ON (service_request_id) service_request_id, nearest,
           12742000 * asin(least(1, sqrt(
               sin((a.phi - b.phi) / 2) ** 2 + cos(a.phi) * cos(b.phi) * sin((a.lam - b.lam) / 2) ** 2
           ))) AS distance_m
    FROM located_incidents AS a
    JOIN centroids AS b ON abs(a.phi - b.phi) < 0.001
    WHERE neighborhood IS NULL AND distance_m <= 2000
    ORDER BY distance_m, nearest
)
SELECT service_request_id, nearest, distance_m
FROM stg_incidents
LEFT JOIN placed USING (service_request_id)
WHERE neighborhood IS NULL
