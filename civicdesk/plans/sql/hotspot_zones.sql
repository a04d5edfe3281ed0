WITH RECURSIVE dense AS (
    SELECT floor(latitude * 100)::INT AS cell_y, floor(longitude * 100)::INT AS cell_x, count(*) AS n_requests
    FROM flagged_requests
    WHERE is_located
    GROUP BY 1, 2
    QUALIFY n_requests * count(*) OVER () >= 2 * sum(n_requests) OVER ()
), reached AS (
    SELECT *, [cell_y, cell_x] AS origin FROM dense
    UNION
    SELECT b.*, origin FROM reached a JOIN dense b ON abs(a.cell_y - b.cell_y) <= 1 AND abs(a.cell_x - b.cell_x) <= 1
)
SELECT cell_y, cell_x, n_requests, min(origin)[1] AS zone_y, min(origin)[2] AS zone_x,
       count(*) OVER same_zone AS zone_cells, (sum(n_requests) OVER same_zone)::BIGINT AS zone_requests
FROM reached
GROUP BY 1, 2, 3
WINDOW same_zone AS (PARTITION BY min(origin))
