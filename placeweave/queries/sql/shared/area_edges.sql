-- Every edge of every ring. The walk steps from header to header through the WKB.
WITH RECURSIVE walk(id, little, start, polygon, ring, rings, points) AS (
    SELECT id, true, if(hex(geometry[1:5]) IN ('0106000000', '0000000006'), 10, 1)::BIGINT, 0, 0, 0::BIGINT, 0::BIGINT
    FROM all_areas WHERE geometry IS NOT NULL
    UNION ALL
    SELECT id, is_little, counted_at + 4, polygon + opens::INT, if(opens, 0, ring + 1), if(opens, n, rings),
        if(opens, 0, n)
    FROM (
        SELECT walk.*, ring = rings AS opens, start + 16 * points AS here,
            if(opens, hex(geometry[here:here]) = '01', little) AS is_little,
            here + if(opens, 5, 0) AS counted_at,
            hex(geometry[counted_at:counted_at + 3]) AS word,
            ('0x' || if(is_little, regexp_replace(word, repeat('(..)', 4), '\4\3\2\1'), word))::BIGINT AS n
        FROM walk JOIN all_areas USING (id)
        WHERE start + 16 * points <= octet_length(geometry)
    )
), rings AS (
    SELECT id, polygon, ring, hex(geometry[start:start + 16 * points - 1]) AS digits,
        if(little, regexp_replace(digits, repeat('(..)', 8), '\8\7\6\5\4\3\2\1', 'g'), digits) AS big, points
    FROM walk JOIN all_areas USING (id) WHERE ring > 0
), vertices AS (
    SELECT id, polygon, ring, n, unhex(vertex[1:16])::BIT::DOUBLE AS x, unhex(vertex[17:32])::BIT::DOUBLE AS y
    FROM (
        SELECT id, polygon, ring, unnest(range(points)) AS n, unnest(regexp_extract_all(big, '.{32}')) AS vertex
        FROM rings
    )
)
SELECT id AS area_id, polygon, ring, n, x AS x1, y AS y1, lead(x) OVER along AS x2, lead(y) OVER along AS y2
FROM vertices
WINDOW along AS (PARTITION BY id, polygon, ring ORDER BY n)
QUALIFY x2 IS NOT NULL
