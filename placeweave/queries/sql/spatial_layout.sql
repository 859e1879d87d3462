SELECT 'places_window' AS lookup, id FROM flat_places
WHERE lon BETWEEN 84.875 AND 85.125 AND lat BETWEEN 4.875 AND 5.125
UNION ALL
SELECT 'places_category', id FROM flat_places WHERE replace(basic_category, chr(0), '') = 'bakery'
UNION ALL
SELECT 'places_region', id FROM flat_places
WHERE replace(address.country, chr(0), '') = 'XB' AND replace(address.region, chr(0), '') = 'XB-01'
UNION ALL
SELECT 'areas_window', id FROM area_sizes WHERE xmax >= 84.875 AND xmin <= 85.125 AND ymax >= 4.875 AND ymin <= 5.125
UNION ALL
SELECT 'areas_level', id FROM all_areas WHERE admin_level = 1
