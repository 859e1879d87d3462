-- The places of the current and the archived releases.
SELECT *, '2025-12-07.0' AS release_name FROM raw_places UNION ALL BY NAME SELECT * FROM old_places
