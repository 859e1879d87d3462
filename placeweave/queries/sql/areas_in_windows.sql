SELECT search_id, count(id) AS overlapping,
    count(*) FILTER (a.xmin >= s.xmin AND a.xmax <= s.xmax AND a.ymin >= s.ymin AND a.ymax <= s.ymax) AS contained
FROM map_searches s LEFT JOIN area_sizes a
    ON s.xmin <= s.xmax AND s.ymin <= s.ymax
    AND a.xmax >= s.xmin AND a.xmin <= s.xmax AND a.ymax >= s.ymin AND a.ymin <= s.ymax
GROUP BY search_id
