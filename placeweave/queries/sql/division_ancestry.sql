WITH RECURSIVE links AS (
    SELECT DISTINCT division_id AS child, parent_division_id AS parent FROM all_areas WHERE child != parent
), paths(visited) AS (
    SELECT [child, parent] FROM links
    UNION ALL
    SELECT list_append(visited, parent) FROM paths JOIN links ON child = visited[-1]
    WHERE NOT list_contains(visited, parent)
)
SELECT *, EXISTS (SELECT 1 FROM all_areas a WHERE a.division_id = ancestor_id) AS ancestor_known
FROM (
    SELECT visited[1] AS division_id, visited[-1] AS ancestor_id, min(len(visited) - 1)::INT AS distance
    FROM paths GROUP BY ALL
)
