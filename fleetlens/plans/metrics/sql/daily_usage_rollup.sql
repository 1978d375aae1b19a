SELECT instanceid, period_time::DATE AS usage_date,
       arg_max(instancetype, period_time) AS instancetype,
       count(*)::INT AS n_periods, count(cpu)::INT AS n_cpu, max(cpu) AS max_cpu,
       avg(cpu) AS avg_cpu, quantile_disc(cpu, 0.95) AS p95_cpu,
       max(iops) AS max_iops, max(mbps) AS max_mbps
FROM period_rows
GROUP BY ALL
