SELECT name, count(*) AS estimate, (sum(count(*)) OVER ())::BIGINT AS named_places
FROM (SELECT lower(trim(replace(names.primary, chr(0), ''), ' ')) AS name FROM raw_places)
WHERE name != ''
GROUP BY name
QUALIFY estimate * 1000 >= named_places
