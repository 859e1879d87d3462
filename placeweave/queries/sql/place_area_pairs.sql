SELECT id AS place_id, area_id FROM raw_places JOIN covered_positions USING (geometry)
