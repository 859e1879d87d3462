SELECT id AS place_id, area_id, lon, lat, name, replace(address.country, chr(0), '') AS primary_country,
    replace(basic_category, chr(0), '') AS basic_category, confidence
FROM flat_places JOIN covered_positions USING (geometry)
WHERE area_id = (SELECT id FROM area_sizes ORDER BY points DESC, id LIMIT 1)
