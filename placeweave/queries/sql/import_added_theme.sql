SELECT id, geometry, replace(division_id, chr(0), '') AS division_id,
    replace(parent_division_id, chr(0), '') AS parent_division_id
FROM all_areas
