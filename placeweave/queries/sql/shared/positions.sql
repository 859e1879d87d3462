-- The position that each distinct point geometry gives.
WITH points AS (
    SELECT DISTINCT geometry, right(hex(geometry), 32) AS digits, hex(geometry) LIKE '01%' AS little
    FROM (
        SELECT geometry FROM raw_places
        UNION ALL SELECT geometry FROM old_places
        UNION ALL SELECT geometry FROM place_edits
    )
    WHERE regexp_full_match(hex(geometry), '(0101000000|0000000001|0101000020E6100000|0020000001000010E6).{32}')
), decoded AS (
    SELECT geometry,
        if(little, regexp_replace(digits, repeat('(..)', 8), '\8\7\6\5\4\3\2\1', 'g'), digits) AS big,
        unhex(big[1:16])::BIT::DOUBLE AS lon,
        unhex(big[17:32])::BIT::DOUBLE AS lat
    FROM points
)
SELECT geometry, lon, lat FROM decoded WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
