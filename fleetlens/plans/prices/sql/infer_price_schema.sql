WITH positions AS (
    SELECT file_id, column_name, list_position(names, column_name) AS place
    FROM (SELECT *, unnest(list_distinct(names)) AS column_name FROM price_headers)
), cells AS (
    SELECT file_id, column_name, place, fields[place] AS text
    FROM positions LEFT JOIN good_price_records USING (file_id)
)
SELECT column_name, count(DISTINCT file_id) AS n_files,
       min(place)::INT AS min_position, max(place)::INT AS max_position, count(text) AS n_values,
       count(*) FILTER (regexp_full_match(text, ' *[+-]?\d+(\.\d+)?([eE][+-]?\d+)? *'))
           AS n_numbers,
       max(length(text))::INT AS max_length,
       CASE WHEN bool_and(regexp_full_match(text, '-?\d{1,18}')) THEN 'bigint'
            WHEN n_values > 0 AND n_numbers = n_values THEN 'double'
            ELSE 'string' END AS inferred_type
FROM cells
GROUP BY column_name
