WITH candidates AS MATERIALIZED (
    SELECT search_id, term, id, names.primary AS name
    FROM map_searches JOIN flat_places p ON p.lon BETWEEN xmin AND xmax AND p.lat BETWEEN ymin AND ymax
)
SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY similarity DESC, id)::INT AS match_rank,
    id AS place_id, similarity
FROM (
    SELECT search_id, id, len(list_intersect(a.grams, b.grams)) / len(list_distinct(a.grams || b.grams)) AS similarity
    FROM candidates JOIN trigram_sets a ON a.text = term JOIN trigram_sets b ON b.text = name
    WHERE similarity >= 0.3
)
QUALIFY match_rank <= 5
