-- The measures of every area with geometry.
SELECT area_id AS id, count(*) FILTER (ring = 1)::INT AS polygons, count(*) FILTER (ring > 1)::INT AS holes,
    sum(points)::INT AS points, sum(if(ring = 1, area, -area)) AS area,
    min(xmin) AS xmin, max(xmax) AS xmax, min(ymin) AS ymin, max(ymax) AS ymax
FROM (
    SELECT area_id, ring, count(*) + 1 AS points, abs(fsum((x1 + x2) * (y2 - y1))) / 2 AS area,
        min(x1) AS xmin, max(x1) AS xmax, min(y1) AS ymin, max(y1) AS ymax
    FROM area_edges GROUP BY area_id, polygon, ring
)
GROUP BY area_id
