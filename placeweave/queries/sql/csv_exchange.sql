SELECT id, lon, lat, nullif(name, '') AS name, nullif(replace(address.locality, chr(0), ''), '') AS primary_locality,
    nullif(replace(basic_category, chr(0), ''), '') AS basic_category, confidence
FROM flat_places
