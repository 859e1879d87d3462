-- The stored cells with a valid id. A path is the bits of the base cell and of the digits in use, so the
-- paths of a cell's ancestors are its prefixes.
SELECT row_id, threshold, cell, place_count, level, path
FROM (
    SELECT *, row_number() OVER () AS row_id, bin(try_cast('0x' || cell AS BIGINT)) AS bits,
        try_cast('0x' || cell[2] AS INT) AS level, bits[9:15 + 3 * level] AS path,
        try_cast('0b' || bits[9:15] AS INT) AS base
    FROM stored_cells
)
WHERE regexp_full_match(cell, '8[0-9a-f]{14}') AND base < 122 AND bits[16 + 3 * level:] NOT LIKE '%0%'
    AND NOT regexp_matches(path[8:], '^(...)*111')
    AND NOT (base IN (4, 14, 24, 38, 49, 58, 63, 72, 83, 97, 107, 117) AND regexp_matches(path[8:], '^(000)*001'))
