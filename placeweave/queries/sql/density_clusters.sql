WITH RECURSIVE near AS MATERIALIZED (
    SELECT a.id, b.id AS other_id
    FROM flat_places a JOIN flat_places b ON b.lon BETWEEN a.lon - 0.006 AND a.lon + 0.006
    WHERE sqrt((a.lon - b.lon) ** 2 + (a.lat - b.lat) ** 2) <= 0.005
), cores AS (
    SELECT id FROM near GROUP BY id HAVING count(*) >= 10
), from_cores AS MATERIALIZED (
    SELECT * FROM near SEMI JOIN cores USING (id)
), reached(id, origin) AS (
    -- Only a core without a smaller core near it can give a cluster its name.
    SELECT other_id, other_id FROM from_cores GROUP BY other_id HAVING min(id) = other_id
    UNION
    SELECT other_id, origin FROM reached JOIN from_cores USING (id) WHERE origin <= id
)
SELECT id AS place_id,
    CASE WHEN id IN (SELECT id FROM cores) THEN 'core' WHEN min(origin) IS NULL THEN 'noise' ELSE 'border' END AS role,
    min(origin) AS cluster_id
FROM flat_places LEFT JOIN reached USING (id)
WHERE lon IS NOT NULL
GROUP BY id
