WITH accepted AS (
    SELECT release_name, lag(release_name) OVER (ORDER BY release_name) AS previous_release
    FROM every_release
    GROUP BY release_name
    HAVING count(*) = count(DISTINCT id) AND count(geometry) = count(*) FILTER (
        regexp_full_match(hex(geometry), '(0101000000|0000000001|0101000020E6100000|0020000001000010E6).{32}')
    )
), covered AS (
    SELECT release_name, area_id, list(id) AS ids
    FROM every_release JOIN covered_positions USING (geometry)
    GROUP BY ALL
), compared AS (
    SELECT r.release_name, a.id AS area_id, previous_release, coalesce(len(now.ids), 0) AS total,
        coalesce(len(earlier.ids), 0) AS earlier_total, coalesce(len(list_intersect(now.ids, earlier.ids)), 0) AS stayed
    FROM accepted r CROSS JOIN all_areas a
    LEFT JOIN covered now ON now.release_name = r.release_name AND now.area_id = a.id
    LEFT JOIN covered earlier ON earlier.release_name = previous_release AND earlier.area_id = a.id
)
SELECT release_name, area_id, previous_release, total, total - stayed AS gained, earlier_total - stayed AS lost
FROM compared
