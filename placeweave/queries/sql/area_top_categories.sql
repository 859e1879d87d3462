WITH counted AS (SELECT * FROM flat_places WHERE lon IS NOT NULL AND basic_category IS NOT NULL),
worldwide AS (
    SELECT basic_category, count(*) / sum(count(*)) OVER () AS world_share FROM counted GROUP BY basic_category
),
counts AS (
    SELECT area_id, basic_category, count(*) AS places FROM counted JOIN covered_positions USING (geometry) GROUP BY ALL
)
SELECT area_id, row_number() OVER (PARTITION BY area_id ORDER BY places DESC, basic_category)::INT AS category_rank,
    admin_level, basic_category, places, places / sum(places) OVER (PARTITION BY area_id) / world_share AS lift
FROM counts JOIN worldwide USING (basic_category) JOIN all_areas ON id = area_id
QUALIFY category_rank <= 3
