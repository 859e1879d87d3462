WITH candidates AS (
    SELECT search_id, p.id
    FROM map_searches s
    JOIN all_areas a ON replace(a.division_id, chr(0), '') = s.division_id
    JOIN covered_positions c ON c.area_id = a.id
    JOIN raw_places p ON p.geometry = c.geometry
    UNION
    SELECT search_id, id
    FROM map_searches JOIN flat_places p ON p.lon BETWEEN xmin AND xmax AND p.lat BETWEEN ymin AND ymax
    WHERE division_id IS NULL
), matching AS (
    SELECT search_id, id, confidence
    FROM candidates JOIN map_searches USING (search_id) JOIN flat_places USING (id)
    WHERE (category IS NULL OR category = replace(basic_category, chr(0), ''))
        AND (country IS NULL OR country = replace(address.country, chr(0), ''))
        AND (region IS NULL OR region = replace(address.region, chr(0), ''))
)
SELECT search_id, count(id) AS matches, first(id ORDER BY confidence DESC NULLS LAST, id) AS best_place_id
FROM map_searches LEFT JOIN matching USING (search_id)
GROUP BY search_id
