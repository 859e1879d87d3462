-- The trigrams of every name and search text that has a word.
SELECT text, list_distinct(flatten(list_transform(
    regexp_extract_all(lower(replace(text, chr(0), '')), '[\pL\pN]+'),
    lambda word: list_transform(range(1, length(word) + 2), lambda i: substr('  ' || word || ' ', i, 3))
))) AS grams
FROM (
    SELECT names.primary AS text FROM raw_places
    UNION SELECT term FROM map_searches
    UNION SELECT pattern_text FROM name_patterns
)
WHERE len(grams) > 0
