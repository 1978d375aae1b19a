-- Raw tests with their output as JSON, null if unreadable, and each interval's number or null.
SELECT *, [CASE WHEN json_type(item, '$.sum.bits_per_second') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (item ->> '$.sum.bits_per_second')::DOUBLE END
           FOR item IN json_extract(output, '$.intervals[*]')] AS rates
FROM (SELECT *, CASE WHEN json_valid(output_json) AND regexp_matches(output_json, '^\s*\{')
                     THEN output_json::JSON END AS output
      FROM speed_tests)
