-- The exact p95, which the job's sketch returns for groups of fewer than 5,000 intervals.
WITH landed AS (
    SELECT * FROM parsed_tests
    WHERE output IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY account_id, make_timestamp(epoch_us(uploaded_at))::DATE, instance_type
        ORDER BY uploaded_at DESC, test_id DESC) = 1
)
SELECT min(gbps) AS min, max(gbps) AS max, avg(gbps) AS avg, quantile_disc(gbps, 0.95) AS p95,
       region_code AS region, instance_type AS instancetype
FROM (SELECT region_code, instance_type, unnest(rates) / 1e9 AS gbps FROM landed)
GROUP BY ALL
ORDER BY region, instancetype
