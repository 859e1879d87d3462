-- The ordered pairs of different places that are close and similarly named.
WITH near AS MATERIALIZED (
    SELECT a.id, b.id AS other_id, a.names.primary AS name, b.names.primary AS other_name
    FROM flat_places a JOIN flat_places b ON b.lon BETWEEN a.lon - 0.002 AND a.lon + 0.002
    WHERE a.id != b.id AND sqrt((a.lon - b.lon) ** 2 + (a.lat - b.lat) ** 2) <= 0.001
)
SELECT id, other_id, len(list_intersect(a.grams, b.grams)) / len(list_distinct(a.grams || b.grams)) AS similarity
FROM near JOIN trigram_sets a ON a.text = name JOIN trigram_sets b ON b.text = other_name
WHERE similarity >= 0.6
