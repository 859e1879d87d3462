-- The current places with their position, name and first address.
SELECT raw_places.*, lon, lat, replace(names.primary, chr(0), '') AS name, addresses[1] AS address
FROM raw_places LEFT JOIN positions USING (geometry)
