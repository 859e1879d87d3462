WITH matched AS (
    SELECT search_id, id, confidence
    FROM map_searches s, flat_places p
    WHERE (s.category IS NULL OR s.category = replace(p.basic_category, chr(0), ''))
        AND (s.country IS NULL OR s.country = replace(p.address.country, chr(0), ''))
        AND (s.region IS NULL OR s.region = replace(p.address.region, chr(0), ''))
)
SELECT search_id, count(id) AS matches, first(id ORDER BY confidence DESC NULLS LAST, id) AS best_place_id
FROM map_searches LEFT JOIN matched USING (search_id)
GROUP BY search_id
