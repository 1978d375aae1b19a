SELECT region_code, instancetype, quantile_disc(bps, 0.5) AS regional_bandwidth
FROM test_intervals
WHERE bps IS NOT NULL
GROUP BY ALL
