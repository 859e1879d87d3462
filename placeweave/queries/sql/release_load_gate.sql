WITH headers AS (
    SELECT release_name, id, hex(geometry) AS digits, digits[1:2] AS byte_order,
        length(digits) >= 18 AND byte_order IN ('00', '01')
            AND try_cast('0x' || if(byte_order = '01', digits[9:10], digits[3:4]) AS INT) & 32 != 0
            AND digits[11:18] != if(byte_order = '01', 'E6100000', '000010E6') AS is_foreign,
        regexp_full_match(digits, '(0101000000|0000000001|0101000020E6100000|0020000001000010E6).{32}') AS is_point
    FROM old_places
)
SELECT release_name, count(*) AS row_count, count(*) - count(id) AS null_ids,
    count(id) - count(DISTINCT id) AS repeated_ids, count(*) FILTER (is_foreign) AS wrong_srid,
    count(*) FILTER (NOT is_foreign AND NOT is_point) AS not_points,
    null_ids + repeated_ids + wrong_srid + not_points = 0 AS loadable
FROM headers
GROUP BY release_name
