-- The 200 largest complex boundary relations.
SELECT id, osm_id, replace(class, chr(0), '') AS class, replace(names.primary, chr(0), '') AS name, points, area,
    row_number() OVER (ORDER BY area DESC, id)::INT AS case_rank
FROM all_areas JOIN area_sizes USING (id)
WHERE osm_id LIKE 'r%' AND points > 1000
QUALIFY case_rank <= 200
