-- Groups of duplicate reports, from every link and its transitive closure.
-- uses: located_incidents
WITH RECURSIVE links AS (
    SELECT a.service_request_id AS id, b.service_request_id AS other, b.requested_datetime AS other_time
    FROM located_incidents AS a
    JOIN located_incidents AS b USING (service_name)
    WHERE abs(epoch_us(a.requested_datetime) - epoch_us(b.requested_datetime)) <= 3600000000
      AND 12742000 * asin(least(1, sqrt(
              sin((a.phi - b.phi) / 2) ** 2 + cos(a.phi) * cos(b.phi) * sin((a.lam - b.lam) / 2) ** 2
          ))) <= 50
), chained AS (
    SELECT * FROM links
    UNION
    SELECT chained.id, links.other, links.other_time FROM chained JOIN links ON links.id = chained.other
)
SELECT id AS service_request_id, first(other ORDER BY other_time, other) AS group_id, count(*) AS group_size
FROM chained
GROUP BY id
