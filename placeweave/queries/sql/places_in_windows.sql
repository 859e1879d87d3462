SELECT search_id, count(id) AS places, first(id ORDER BY confidence DESC NULLS LAST, id) AS best_place_id
FROM map_searches LEFT JOIN flat_places p ON p.lon BETWEEN xmin AND xmax AND p.lat BETWEEN ymin AND ymax
GROUP BY search_id
