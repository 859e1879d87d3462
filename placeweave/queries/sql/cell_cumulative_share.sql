SELECT threshold, cell, place_count,
    sum(place_count) OVER (clustering ORDER BY place_count) / sum(place_count) OVER clustering AS cumulative_share
FROM stored_cells
WINDOW clustering AS (PARTITION BY threshold)
