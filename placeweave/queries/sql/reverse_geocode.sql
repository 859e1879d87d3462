WITH smallest AS (
    SELECT c.geometry, subtype, area_id, replace(names.primary, chr(0), '') AS name
    FROM covered_positions c JOIN all_areas ON id = area_id JOIN area_sizes USING (id)
    QUALIFY row_number() OVER (PARTITION BY c.geometry, subtype ORDER BY area, id) = 1
)
SELECT id AS place_id,
    max(area_id) FILTER (subtype = 'country') AS country_area_id,
    max(area_id) FILTER (subtype = 'region') AS region_area_id,
    max(area_id) FILTER (subtype = 'county') AS county_area_id,
    max(area_id) FILTER (subtype = 'locality') AS locality_area_id,
    max(area_id) FILTER (subtype = 'neighborhood') AS neighborhood_area_id,
    max(name) FILTER (subtype = 'locality') AS locality_name
FROM raw_places LEFT JOIN smallest USING (geometry)
GROUP BY id
