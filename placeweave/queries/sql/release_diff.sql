WITH earlier AS (
    SELECT * REPLACE (next_release AS release_name) FROM archived_states JOIN release_order USING (release_name)
)
SELECT release_name, id,
    CASE WHEN old.id IS NULL THEN 'added' WHEN new.id IS NULL THEN 'removed' ELSE 'changed' END AS change,
    if(change = 'changed', old.lon IS DISTINCT FROM new.lon OR old.lat IS DISTINCT FROM new.lat, NULL) AS moved,
    if(change = 'changed', old.name IS DISTINCT FROM new.name, NULL) AS renamed,
    if(change = 'changed', old.basic_category IS DISTINCT FROM new.basic_category, NULL) AS recategorized
FROM earlier old FULL JOIN archived_states new USING (release_name, id)
WHERE release_name > (SELECT min(release_name) FROM old_places) AND coalesce(moved OR renamed OR recategorized, true)
