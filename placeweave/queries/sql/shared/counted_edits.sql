-- The edits that put a place somewhere, once each.
SELECT DISTINCT edit_id, place_id, edited_at, geometry
FROM place_edits JOIN positions USING (geometry)
WHERE NOT is_delete AND place_id IS NOT NULL
