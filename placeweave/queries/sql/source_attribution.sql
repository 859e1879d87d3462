WITH mentions AS (
    SELECT theme, id, replace(unnest(sources).dataset, chr(0), '') AS dataset,
        generate_subscripts(sources, 1) AS position
    FROM (
        SELECT 'places' AS theme, id, sources FROM raw_places UNION ALL SELECT 'divisions', id, sources FROM all_areas
    )
)
SELECT theme, dataset, count(*) AS mentions, count(DISTINCT id) AS features,
    count(*) FILTER (position = 1) AS first_source_features,
    count(DISTINCT id) FILTER (datasets = 1) AS sole_source_features
FROM (
    SELECT *, count(DISTINCT dataset) OVER (PARTITION BY theme, id) AS datasets FROM mentions WHERE dataset IS NOT NULL
)
GROUP BY theme, dataset
