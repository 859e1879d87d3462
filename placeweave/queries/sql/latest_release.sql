SELECT split_part(file_path, '/', 2) AS release_name, count(DISTINCT file_path) AS place_files
FROM release_files
WHERE regexp_full_match(file_path, 'release/[^/]+/theme=places/type=place/[^/]+')
GROUP BY release_name
ORDER BY release_name DESC
LIMIT 1
