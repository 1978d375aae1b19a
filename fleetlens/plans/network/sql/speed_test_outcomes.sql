WITH judged AS (
    SELECT instance_type, make_timestamp(epoch_us(uploaded_at)) AS uploaded_at,
           CASE WHEN output IS NULL THEN 'unreadable'
                WHEN json_type(output, '$.error') != 'NULL' THEN 'failed'
                WHEN len(rates) = 0 OR list_count(rates) < len(rates) THEN 'incomplete'
                ELSE 'good' END AS outcome
    FROM parsed_tests
)
SELECT instance_type, count(*) AS n_tests,
       count(*) FILTER (outcome = 'unreadable') AS n_unreadable,
       count(*) FILTER (outcome = 'failed') AS n_failed,
       count(*) FILTER (outcome = 'incomplete') AS n_incomplete,
       count(*) FILTER (outcome = 'good') AS n_good,
       max(uploaded_at) FILTER (outcome = 'good') AS last_good_at
FROM judged
GROUP BY ALL
