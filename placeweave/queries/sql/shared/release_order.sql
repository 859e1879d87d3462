-- The archived releases in text order.
SELECT release_name, row_number() OVER in_order AS number, lead(release_name) OVER in_order AS next_release
FROM (SELECT DISTINCT release_name FROM old_places)
WINDOW in_order AS (ORDER BY release_name)
