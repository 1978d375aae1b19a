-- The exact p95, which the job's sketch returns for groups of fewer than 5,000 rows.
SELECT az, v.* EXCLUDE (region_code), instanceid, quantile_disc(cpu, 0.95) AS p95cpu,
       quantile_disc(iops, 0.95) AS p95iops, quantile_disc(mbps, 0.95) AS p95network, instancetags
FROM typed_archive JOIN offer_variants v USING (instancetype, region_code)
WHERE accountid IS NOT NULL
GROUP BY ALL
