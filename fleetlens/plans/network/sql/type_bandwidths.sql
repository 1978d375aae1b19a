SELECT instancetype, quantile_disc(bps, 0.5) AS bandwidth
FROM test_intervals
WHERE bps IS NOT NULL
GROUP BY ALL
