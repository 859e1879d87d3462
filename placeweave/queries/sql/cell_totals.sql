WITH members AS (SELECT threshold, list(place_count) AS counts FROM stored_cells GROUP BY threshold)
SELECT threshold, len(counts) AS total_cells, list_sum(counts)::BIGINT AS total_places,
    floor(list_avg(counts) + 0.5)::BIGINT AS avg_count, floor(list_stddev_samp(counts) + 0.5)::BIGINT AS stddev_count,
    list_min(counts) AS min_count, list_max(counts) AS max_count,
    len(list_filter(counts, lambda places: places = 1)) AS single_place_cells
FROM members
