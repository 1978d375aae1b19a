-- The whole records of the price files, as lists of fields; a file's header has record_no 0.
WITH lines AS (
    SELECT *, len(regexp_extract_all(line_text, '"')) AS quotes,
           (sum(quotes) OVER (PARTITION BY file_id ORDER BY line_no) - quotes) % 2 = 0 AS starts
    FROM price_lines
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY file_id ORDER BY line_no) - 6 AS record_no
    FROM lines
    WHERE line_text != '' OR NOT starts
), records AS (
    SELECT file_id, record_no::INT AS record_no,
           string_agg(line_text, chr(10) ORDER BY line_no) AS text
    FROM numbered
    GROUP BY ALL
    HAVING sum(quotes) % 2 = 0
)
SELECT file_id, record_no,
       [nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(text || ',', '("([^"]|"")*"|[^,]*),', 1)] AS fields
FROM records
WHERE record_no >= 0
