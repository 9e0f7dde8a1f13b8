-- The staged requests with a usable point, also in radians.
-- uses: stg_incidents
SELECT *, radians(latitude) AS phi, radians(longitude) AS lam
FROM stg_incidents
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude != 0 OR longitude != 0)
