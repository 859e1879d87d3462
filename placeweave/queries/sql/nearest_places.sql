SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY distance, id)::INT AS match_rank,
    id AS place_id, distance
FROM (
    SELECT search_id, id, sqrt((p.lon - s.lon) * (p.lon - s.lon) + (p.lat - s.lat) * (p.lat - s.lat)) AS distance
    FROM map_searches s, flat_places p
    WHERE distance <= 0.1 AND (category IS NULL OR category = basic_category)
)
QUALIFY match_rank <= 5
