SELECT country, subtype, count(*) AS areas, count(*) FILTER (parent_division_id IS NULL) AS no_parent,
    count(*) FILTER (parent_division_id = division_id) AS own_parent,
    count(*) FILTER (parent_division_id IS NOT NULL AND NOT is_known) AS unknown_parent,
    areas - no_parent - own_parent - unknown_parent AS linked,
    count(*) FILTER (is_known AND country IS NOT NULL AND NOT shares_country) AS foreign_parent
FROM (
    SELECT *, EXISTS (SELECT 1 FROM all_areas p WHERE p.division_id = a.parent_division_id) AS is_known,
        EXISTS (
            SELECT 1 FROM all_areas p WHERE p.division_id = a.parent_division_id AND p.country = a.country
        ) AS shares_country
    FROM all_areas a
)
GROUP BY country, subtype
