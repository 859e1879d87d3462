SELECT a.id AS area_id, replace(a.names.primary, chr(0), '') AS name, replace(subtype, chr(0), '') AS subtype,
    count(p.id) AS places, count(*) FILTER (len(websites) > 0) AS with_website,
    count(*) FILTER (len(emails) > 0) AS with_email, count(*) FILTER (len(phones) > 0) AS with_phone,
    avg(confidence) AS mean_confidence
FROM all_areas a
LEFT JOIN (FROM raw_places JOIN covered_positions USING (geometry) WHERE confidence >= 0.5) p ON p.area_id = a.id
WHERE replace(class, chr(0), '') = 'land'
GROUP BY ALL
