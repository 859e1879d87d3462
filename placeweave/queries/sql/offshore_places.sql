WITH afloat AS (
    SELECT division_id, p.id AS place_id, lon, lat
    FROM flat_places p JOIN covered_positions USING (geometry) JOIN all_areas a ON a.id = area_id
    WHERE class IN ('land', 'maritime')
    GROUP BY ALL HAVING bool_and(class = 'maritime')
), shores AS (
    SELECT division_id, x1, y1, x2 - x1 AS dx, y2 - y1 AS dy
    FROM area_edges JOIN all_areas ON id = area_id WHERE class = 'land' AND (dx != 0 OR dy != 0)
)
SELECT division_id, place_id, sqrt(min((lon - x1 - along * dx) ** 2 + (lat - y1 - along * dy) ** 2)) AS shore_distance
FROM (
    SELECT *, least(greatest(((lon - x1) * dx + (lat - y1) * dy) / (dx * dx + dy * dy), 0), 1) AS along
    FROM afloat JOIN shores USING (division_id)
)
GROUP BY division_id, place_id
