-- Each archived place in the releases where it has exactly one state.
SELECT *
FROM (
    SELECT DISTINCT release_name, id, lon, lat, names.primary AS name, basic_category
    FROM old_places LEFT JOIN positions USING (geometry) WHERE id IS NOT NULL
)
QUALIFY count(*) OVER (PARTITION BY release_name, id) = 1
