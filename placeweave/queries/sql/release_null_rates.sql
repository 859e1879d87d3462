WITH sizes AS (
    SELECT release_name, length(replace(COLUMNS('^(id|name|primary_.*|basic_category)$'), chr(0), '')),
        len(COLUMNS('^(websites|emails|phones|sources)$')),
        if(geometry IS NULL, NULL, 1) AS geometry, if(confidence IS NULL, NULL, 1) AS confidence,
        if(bbox IS NULL, NULL, 1) AS bbox
    FROM (
        SELECT *, names.primary AS name, addresses[1].country AS primary_country,
            addresses[1].region AS primary_region, addresses[1].locality AS primary_locality
        FROM every_release
    )
)
SELECT release_name, column_name, count(*) AS row_count, count(*) - count(size) AS null_count,
    count(*) FILTER (size = 0) AS empty_count, null_count / row_count AS null_rate
FROM sizes UNPIVOT INCLUDE NULLS (size FOR column_name IN (COLUMNS(* EXCLUDE release_name)))
GROUP BY release_name, column_name
