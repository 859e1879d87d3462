SELECT pattern_id, id AS place_id, name
FROM name_patterns, flat_places
WHERE CASE kind
    WHEN 'like' THEN name LIKE pattern_text ESCAPE '\'
    WHEN 'ilike' THEN lower(name) LIKE lower(pattern_text) ESCAPE '\'
    WHEN 'regex' THEN regexp_matches(name, pattern_text)
END
