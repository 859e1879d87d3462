WITH pairs AS (
    SELECT threshold, count(*) AS pairs, count(DISTINCT above.cell) AS covering
    FROM cell_paths below JOIN cell_paths above USING (threshold)
    WHERE above.level BETWEEN 1 AND below.level - 1 AND starts_with(below.path, above.path)
    GROUP BY threshold
)
SELECT threshold, coalesce(pairs, 0) AS overlapping_pairs, coalesce(covering, 0) AS covering_cells,
    count(*) FILTER (cell NOT IN (SELECT cell FROM cell_paths)) AS invalid_cells
FROM stored_cells LEFT JOIN pairs USING (threshold)
GROUP BY threshold, pairs, covering
