SELECT id, min(release_name) AS valid_from, last(next_release ORDER BY number) AS valid_to, lon, lat, name,
    basic_category
FROM (
    SELECT *, number - row_number() OVER (PARTITION BY id, lon, lat, name, basic_category ORDER BY number) AS run
    FROM archived_states JOIN release_order USING (release_name)
)
GROUP BY id, lon, lat, name, basic_category, run
