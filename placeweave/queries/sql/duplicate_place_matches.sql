SELECT id AS place_id, count(*) AS matches, first(other_id ORDER BY similarity DESC, other_id) AS best_match_id,
    max(similarity) AS similarity
FROM matching_places
GROUP BY id
