-- One row per machine, over its current rows.
SELECT instanceid, accountid, az, region_code, instancetype, instancetags,
       count(*) / 2 AS hours, count(cpu) AS n_periods, max(cpu) AS peak_cpu,
       quantile_disc(cpu, 0.95) AS p95_cpu, max(iops) AS peak_iops, max(mbps) AS peak_mbps
FROM current_rows
GROUP BY ALL
