WITH countries AS (
    SELECT c.geometry, country FROM covered_positions c JOIN all_areas ON id = area_id
    WHERE subtype IN ('country', 'dependency')
)
SELECT id AS place_id, address.country AS address_country, min(countries.country) AS located_country
FROM flat_places LEFT JOIN countries USING (geometry)
WHERE lon IS NOT NULL AND address_country IS NOT NULL
GROUP BY place_id, address_country
HAVING count(*) FILTER (countries.country = address.country) = 0
