SELECT country, subtype, class, count(*) AS areas, count(DISTINCT division_id) AS divisions,
    count(*) / sum(count(*)) OVER (PARTITION BY country) AS share,
    min(admin_level) AS min_level, max(admin_level) AS max_level, count(*) - count(geometry) AS without_geometry
FROM all_areas
GROUP BY country, subtype, class
