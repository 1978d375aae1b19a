SELECT region_code AS region, instancetype, count(DISTINCT doc_id) AS n_tests,
       min(gbps) AS min, max(gbps) AS max, avg(gbps) AS avg, quantile_disc(gbps, 0.95) AS p95
FROM (SELECT *, bps / 1e9 AS gbps FROM test_intervals)
WHERE n_intervals = 60
GROUP BY ALL
ORDER BY region, instancetype
