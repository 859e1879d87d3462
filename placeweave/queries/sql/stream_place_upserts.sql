SELECT * FROM edited_places
