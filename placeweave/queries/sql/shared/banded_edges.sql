-- Each edge once for every band of 1/16 degree of latitude that it reaches.
SELECT *, unnest(generate_series(floor(least(y1, y2) * 16)::BIGINT, floor(greatest(y1, y2) * 16)::BIGINT)) AS band
FROM area_edges
