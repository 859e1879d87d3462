SELECT release_name, id, lon, lat, replace(names.primary, chr(0), '') AS name,
    replace(addresses[1].country, chr(0), '') AS primary_country,
    replace(basic_category, chr(0), '') AS basic_category, confidence
FROM (SELECT DISTINCT * FROM old_places) LEFT JOIN positions USING (geometry)
QUALIFY id IS NOT NULL AND count(*) OVER (PARTITION BY release_name, id) = 1 AND (geometry IS NULL OR lon IS NOT NULL)
