WITH regions AS (
    SELECT c.geometry, country, region
    FROM covered_positions c JOIN all_areas ON id = area_id WHERE subtype = 'region'
    QUALIFY row_number() OVER (PARTITION BY c.geometry ORDER BY id) = 1
)
SELECT *, places / sum(places) OVER (PARTITION BY level, country, region) AS share
FROM (
    SELECT CASE grouping(country, region) WHEN 0 THEN 'region' WHEN 1 THEN 'country' ELSE 'world' END AS level,
        country, region, basic_category, count(*) AS places
    FROM raw_places LEFT JOIN regions USING (geometry)
    GROUP BY basic_category, ROLLUP (country, region)
)
