-- Over all pairs of cells of a clustering, the share of places in the second where it is no fuller than the first.
SELECT threshold,
    round(1 - 2 * sum(b.place_count) FILTER (b.place_count <= a.place_count) / sum(b.place_count), 4) AS gini
FROM stored_cells a JOIN stored_cells b USING (threshold)
GROUP BY threshold
