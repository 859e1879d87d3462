SELECT search_id, count(a.id) AS areas, count(DISTINCT replace(a.division_id, chr(0), '')) AS divisions,
    min(a.id) AS first_area_id
FROM map_searches s LEFT JOIN all_areas a
    ON (s.division_id IS NULL OR s.division_id = replace(a.division_id, chr(0), ''))
    AND (s.country IS NULL OR s.country = replace(a.country, chr(0), ''))
    AND (s.region IS NULL OR s.region = replace(a.region, chr(0), ''))
    AND (s.admin_level IS NULL OR s.admin_level = a.admin_level)
GROUP BY search_id
