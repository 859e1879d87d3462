SELECT pattern_id, row_number() OVER (PARTITION BY pattern_id ORDER BY similarity DESC, id)::INT AS match_rank,
    id AS place_id, similarity
FROM (
    SELECT pattern_id, id, len(list_intersect(a.grams, b.grams)) / len(list_distinct(a.grams || b.grams)) AS similarity
    FROM name_patterns JOIN trigram_sets a ON a.text = pattern_text,
        raw_places JOIN trigram_sets b ON b.text = names.primary
    WHERE kind = 'fuzzy' AND similarity >= 0.3
)
QUALIFY match_rank <= 10
