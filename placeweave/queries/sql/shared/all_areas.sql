-- Both area tables.
SELECT *, replace(split_part(sources[1].record_id, '@', 1), chr(0), '') AS osm_id
FROM (SELECT * FROM major_areas UNION ALL SELECT * FROM local_areas)
