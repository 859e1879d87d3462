SELECT threshold, res, count(*) AS cells, sum(place_count)::BIGINT AS places,
    (2 * places + cells) // (2 * cells) AS avg_per_cell,
    min(place_count) AS min_per_cell, max(place_count) AS max_per_cell
FROM stored_cells
GROUP BY threshold, res
