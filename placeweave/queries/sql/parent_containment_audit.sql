WITH probes AS (
    SELECT DISTINCT area_id AS child_id, p.id AS parent_area_id, x1 AS lon, y1 AS lat
    FROM area_edges JOIN all_areas c ON c.id = area_id JOIN all_areas p ON p.division_id = c.parent_division_id
    WHERE ring = 1 AND p.id != c.id AND p.geometry IS NOT NULL
), verdicts AS (
    SELECT child_id, parent_area_id,
        count(*) FILTER (turn = 0 AND lon BETWEEN least(x1, x2) AND greatest(x1, x2)) > 0
            OR count(*) FILTER ((y1 > lat) != (y2 > lat) AND (turn > 0) = (y2 > y1)) % 2 = 1 AS is_covered
    FROM (
        SELECT *, (x2 - x1) * (lat - y1) - (y2 - y1) * (lon - x1) AS turn
        FROM probes LEFT JOIN banded_edges
            ON area_id = parent_area_id AND band = floor(lat * 16)::BIGINT
                AND lat BETWEEN least(y1, y2) AND greatest(y1, y2)
    )
    GROUP BY child_id, parent_area_id, lon, lat
)
SELECT child_id AS area_id, parent_area_id, count(*)::INT AS vertices,
    count(*) FILTER (NOT is_covered)::INT AS outside_vertices
FROM verdicts
GROUP BY child_id, parent_area_id
