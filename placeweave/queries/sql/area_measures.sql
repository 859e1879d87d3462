SELECT id, area_sizes.* EXCLUDE (id), coalesce(points > 1000 AND osm_id LIKE 'r%', false) AS is_complex_relation
FROM all_areas LEFT JOIN area_sizes USING (id)
