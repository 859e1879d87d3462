SELECT threshold,
    row_number() OVER (PARTITION BY threshold ORDER BY place_count DESC, cell, res)::INT AS violation_rank,
    cell, res, place_count
FROM stored_cells
WHERE place_count > threshold
QUALIFY violation_rank <= 10
