-- Dense cells and their hotspots, found by passing the first cell along until nothing changes.
WITH RECURSIVE dense AS (
    SELECT floor(y * 1000)::BIGINT AS cell_y, floor(x * 1000)::BIGINT AS cell_x, count(*) AS requests
    FROM (SELECT try_cast(lat AS DOUBLE) AS y, try_cast(long AS DOUBLE) AS x FROM provider_requests)
    WHERE abs(y) <= 90 AND abs(x) <= 180 AND (y != 0 OR x != 0)
    GROUP BY cell_y, cell_x
    QUALIFY requests >= 2 * avg(requests) OVER ()
), labelled(cell_y, cell_x, first_cell) USING KEY (cell_y, cell_x) AS (
    SELECT cell_y, cell_x, [cell_y, cell_x] FROM dense
    UNION ALL
    SELECT known.cell_y, known.cell_x, min(labelled.first_cell)
    FROM labelled
    JOIN recurring.labelled AS known
        ON abs(known.cell_y - labelled.cell_y) <= 1 AND abs(known.cell_x - labelled.cell_x) <= 1
    WHERE labelled.first_cell < known.first_cell
    GROUP BY known.cell_y, known.cell_x
)
SELECT cell_y, cell_x, requests, first_cell[1] AS hotspot_y, first_cell[2] AS hotspot_x,
       count(*) OVER hotspot AS hotspot_cells, (sum(requests) OVER hotspot)::BIGINT AS hotspot_requests
FROM dense
JOIN labelled USING (cell_y, cell_x)
WINDOW hotspot AS (PARTITION BY first_cell)
