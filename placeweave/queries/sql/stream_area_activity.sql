SELECT area_id, utc::DATE AS day, count(*) AS edits, max(utc) AS last_edited_at
FROM (SELECT *, make_timestamp(epoch_us(edited_at)) AS utc FROM counted_edits) JOIN covered_positions USING (geometry)
GROUP BY area_id, day
