WITH members AS (
    SELECT threshold, decile, list(place_count) AS counts
    FROM (SELECT *, ntile(10) OVER (PARTITION BY threshold ORDER BY place_count)::INT AS decile FROM stored_cells)
    GROUP BY ALL
)
SELECT threshold, decile, len(counts) AS cells, list_min(counts) AS min_count,
    floor(list_avg(counts) + 0.5)::BIGINT AS avg_count, list_max(counts) AS max_count,
        list_sum(counts)::BIGINT AS total_places
FROM members
