SELECT id, position::INT AS address_number, geometry, replace(address.freeform, chr(0), '') AS freeform,
    replace(address.locality, chr(0), '') AS locality, replace(address.region, chr(0), '') AS region,
    replace(address.country, chr(0), '') AS country
FROM (SELECT id, geometry, unnest(addresses) AS address, generate_subscripts(addresses, 1) AS position FROM raw_places)
WHERE address IS NOT NULL
