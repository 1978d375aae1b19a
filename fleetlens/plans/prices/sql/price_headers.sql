SELECT file_id, [replace(lower(coalesce(text, '')), ' ', '_') FOR text IN fields] AS names
FROM price_records
WHERE record_no = 0
