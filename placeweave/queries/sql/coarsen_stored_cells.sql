WITH lineage AS (
    SELECT *, path[1:7 + 3 * res] AS ancestor, sum(place_count) OVER (PARTITION BY ancestor) AS load
    FROM (SELECT *, unnest(generate_series(least(level, 1), level))::INT AS res FROM cell_paths WHERE threshold = 10000)
), moved AS (
    SELECT * FROM lineage WHERE load <= 30000 OR res = level
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY res) = 1
)
SELECT printf('8%x%013x', res, ('0b' || rpad(ancestor, 52, '1'))::BIGINT) AS cell, res,
    sum(place_count)::BIGINT AS place_count, count(*) AS merged_rows
FROM moved
GROUP BY ancestor, res
