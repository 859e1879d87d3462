WITH RECURSIVE reached(id, origin) AS (
    SELECT id, id FROM matching_places
    UNION
    SELECT other_id, origin FROM reached JOIN matching_places USING (id) WHERE origin < other_id
)
SELECT id AS place_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
    row_number() OVER (PARTITION BY group_id ORDER BY confidence DESC NULLS LAST, id) = 1 AS is_kept
FROM (SELECT id, min(origin) AS group_id FROM reached GROUP BY id) JOIN raw_places USING (id)
