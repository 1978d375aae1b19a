SELECT file_id, record_no, names, fields
FROM price_records JOIN price_headers USING (file_id)
WHERE record_no > 0 AND len(fields) = len(names)
