WITH files AS (
    SELECT *, split_part(file_path, '/', 2) AS release_name, split_part(file_path, '/', 3)[7:] AS theme,
        split_part(file_path, '/', 4)[6:] AS feature_type
    FROM release_files
    WHERE regexp_full_match(file_path, 'release/[^/]+/theme=[^/]+/type=[^/]+/[^/]+')
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY modified_at DESC, size_bytes DESC) = 1
)
SELECT release_name, theme, feature_type, count(*) AS files, sum(size_bytes)::BIGINT AS total_bytes,
    make_timestamp(epoch_us(max(modified_at))) AS last_modified,
    release_name IS NOT DISTINCT FROM
        (SELECT max(release_name) FROM files WHERE theme = 'places' AND feature_type = 'place')
        AS is_import_release
FROM files
GROUP BY release_name, theme, feature_type
