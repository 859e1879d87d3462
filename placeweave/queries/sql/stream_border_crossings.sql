WITH countries AS (
    SELECT c.geometry, min(country) AS country
    FROM covered_positions c JOIN all_areas ON id = area_id WHERE subtype IN ('country', 'dependency')
    GROUP BY c.geometry
)
SELECT edit_id, place_id, lag(edit_id) OVER in_order AS previous_edit_id,
    lag(country) OVER in_order AS from_country, country AS to_country
FROM counted_edits LEFT JOIN countries USING (geometry)
WINDOW in_order AS (PARTITION BY place_id ORDER BY edited_at, edit_id)
QUALIFY previous_edit_id IS NOT NULL AND from_country IS DISTINCT FROM to_country
