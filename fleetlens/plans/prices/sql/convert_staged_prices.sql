WITH cells AS (
    SELECT column_name, record_no, fields[list_position(names, column_name)] AS text,
           CASE column_name WHEN 'priceperunit' THEN 'double' WHEN 'vcpu' THEN 'int'
                            WHEN 'effectivedate' THEN 'date' ELSE 'string' END AS target_type,
           CASE target_type WHEN 'double' THEN (priceperunit + 0)::TEXT WHEN 'int' THEN vcpu::TEXT
                            WHEN 'date' THEN effectivedate::TEXT ELSE text END AS copied
    FROM (SELECT DISTINCT unnest(names) AS column_name FROM price_headers)
    LEFT JOIN (FROM good_price_records JOIN ingest_price_list USING (file_id, record_no)) ON true
)
SELECT column_name, target_type, count(record_no) AS n_rows, count(text) AS n_staged,
       count(copied) AS n_copied, count(text) - count(copied) AS n_lost,
       count(DISTINCT copied) AS n_distinct,
       if(target_type = 'string', coalesce(sum(length(copied)), 0), NULL)::BIGINT AS total_length
FROM cells
GROUP BY column_name, target_type
