-- The places after all edits, with a row for each deleted one.
WITH winners AS (
    SELECT * FROM place_edits LEFT JOIN positions USING (geometry)
    WHERE place_id IS NOT NULL AND (is_delete OR lon IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT * REPLACE (replace(name, chr(0), '') AS name, replace(basic_category, chr(0), '') AS basic_category)
FROM (
    SELECT place_id AS id, false AS is_deleted, lon, lat, name, basic_category, confidence, edit_id AS last_edit_id
    FROM winners WHERE NOT is_delete
    UNION ALL
    SELECT place_id, true, NULL, NULL, NULL, NULL, NULL, edit_id FROM winners WHERE is_delete
    UNION ALL
    SELECT id, false, lon, lat, name, basic_category, confidence, NULL
    FROM flat_places WHERE id NOT IN (SELECT place_id FROM winners)
)
