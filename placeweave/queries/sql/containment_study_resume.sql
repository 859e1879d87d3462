WITH latest AS (SELECT max(results_file) AS results_file FROM study_progress),
totals AS (
    SELECT area_id AS id, count(*) AS total FROM raw_places JOIN covered_positions USING (geometry) GROUP BY area_id
)
SELECT id AS area_id, results_file, coalesce(total, 0) AS total
FROM study_cases LEFT JOIN totals USING (id), latest
WHERE NOT EXISTS (SELECT 1 FROM study_progress p WHERE p.area_id = id AND p.results_file = latest.results_file)
