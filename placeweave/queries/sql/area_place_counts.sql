SELECT a.id AS area_id, count(c.area_id) AS total, count(*) FILTER (is_on_edge) AS on_boundary
FROM all_areas a LEFT JOIN (raw_places JOIN covered_positions c USING (geometry)) ON c.area_id = a.id
GROUP BY a.id
