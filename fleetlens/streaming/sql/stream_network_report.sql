SELECT region_code, instance_type, count(DISTINCT test_id) AS n_tests, count(*) AS n_values,
       min(gbps) AS min_gbps, max(gbps) AS max_gbps, avg(gbps) AS avg_gbps
FROM (SELECT test_id, region_code, instance_type, unnest(rates) / 1e9 AS gbps FROM parsed_tests)
WHERE gbps IS NOT NULL
GROUP BY ALL
