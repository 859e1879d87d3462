-- Each point geometry with every area that covers it, by the crossings of a ray with all edges.
SELECT geometry, area_id, bool_or(turn = 0 AND lon BETWEEN least(x1, x2) AND greatest(x1, x2)) AS is_on_edge
FROM (
    SELECT *, (x2 - x1) * (lat - y1) - (y2 - y1) * (lon - x1) AS turn
    FROM positions JOIN banded_edges ON band = floor(lat * 16)::BIGINT
    WHERE lat BETWEEN least(y1, y2) AND greatest(y1, y2) AND lon <= greatest(x1, x2)
)
GROUP BY geometry, area_id
HAVING is_on_edge OR count(*) FILTER ((y1 > lat) != (y2 > lat) AND (turn > 0) = (y2 > y1)) % 2 = 1
