SELECT * EXCLUDE (is_deleted) FROM edited_places WHERE NOT is_deleted
