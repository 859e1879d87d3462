SELECT theme, id,
    CASE
        WHEN coalesce(isnan(bbox.xmin) OR isnan(bbox.xmax) OR isnan(bbox.ymin) OR isnan(bbox.ymax), true) THEN 'missing'
        WHEN bbox.xmin > xmin OR bbox.ymin > ymin OR bbox.xmax < xmax OR bbox.ymax < ymax THEN 'not_enclosing'
    END AS problem,
    xmin, xmax, ymin, ymax
FROM (
    SELECT 'divisions' AS theme, id, bbox, xmin, xmax, ymin, ymax FROM all_areas JOIN area_sizes USING (id)
    UNION ALL
    SELECT 'places', id, bbox, lon, lon, lat, lat FROM flat_places WHERE geometry IS NOT NULL
)
WHERE problem IS NOT NULL
