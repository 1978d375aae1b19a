SELECT run_date, az[:-2] AS region_code, count(DISTINCT instanceid) AS n_machines,
       count(*) AS n_rows, min(period_time) AS first_period, max(period_time) AS last_period,
       max(cpuutilization) AS maxcpu
FROM daily_runs
WHERE complete
GROUP BY ALL
