WITH edges AS (SELECT subtype, e.* FROM banded_edges e JOIN all_areas ON id = area_id WHERE class = 'land'),
squares AS (
    SELECT *, unnest(generate_series(floor(least(x1, x2) * 16)::BIGINT, floor(greatest(x1, x2) * 16)::BIGINT)) AS strip
    FROM edges
), meeting AS (
    SELECT a.area_id AS one, b.area_id AS other, subtype
    FROM squares a JOIN squares b USING (subtype, band, strip)
    WHERE a.area_id < b.area_id
        AND least(a.x1, a.x2) <= greatest(b.x1, b.x2) AND least(b.x1, b.x2) <= greatest(a.x1, a.x2)
        AND least(a.y1, a.y2) <= greatest(b.y1, b.y2) AND least(b.y1, b.y2) <= greatest(a.y1, a.y2)
        AND sign((a.x2 - a.x1) * (b.y1 - a.y1) - (a.y2 - a.y1) * (b.x1 - a.x1))
            * sign((a.x2 - a.x1) * (b.y2 - a.y1) - (a.y2 - a.y1) * (b.x2 - a.x1)) <= 0
        AND sign((b.x2 - b.x1) * (a.y1 - b.y1) - (b.y2 - b.y1) * (a.x1 - b.x1))
            * sign((b.x2 - b.x1) * (a.y2 - b.y1) - (b.y2 - b.y1) * (a.x2 - b.x1)) <= 0
), nested AS (
    SELECT v.area_id AS one, e.area_id AS other, subtype
    FROM edges v JOIN edges e USING (subtype, band)
    WHERE v.ring = 1 AND v.n = 0 AND band = floor(v.y1 * 16) AND v.area_id != e.area_id
        AND (e.y1 > v.y1) != (e.y2 > v.y1)
        AND ((e.x2 - e.x1) * (v.y1 - e.y1) > (e.y2 - e.y1) * (v.x1 - e.x1)) = (e.y2 > e.y1)
    GROUP BY one, v.polygon, other, subtype HAVING count(*) % 2 = 1
)
SELECT DISTINCT least(one, other) AS area_id, greatest(one, other) AS neighbour_id, subtype
FROM (SELECT * FROM meeting UNION ALL SELECT * FROM nested)
