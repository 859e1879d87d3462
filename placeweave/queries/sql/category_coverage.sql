SELECT release_name, addresses[1].country AS country, count(*) AS places, count(basic_category) AS categorized,
    categorized / places AS coverage, count(DISTINCT basic_category) AS categories,
    any_value(in_release) - categories AS missing_categories
FROM every_release
JOIN (
    SELECT release_name, count(DISTINCT basic_category) AS in_release FROM every_release GROUP BY ALL
) USING (release_name)
GROUP BY release_name, country
