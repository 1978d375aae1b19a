-- The exact p95, which the job's sketch returns for groups of fewer than 5,000 intervals.
SELECT min(gbps) AS min, max(gbps) AS max, avg(gbps) AS avg, quantile_disc(gbps, 0.95) AS p95,
       region_code AS region, instancetype
FROM (SELECT *, bps / 1e9 AS gbps FROM test_intervals)
GROUP BY ALL
ORDER BY region, instancetype
