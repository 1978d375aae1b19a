SELECT instanceid, instancetype, count(*) AS n_periods, max(cpu) AS peak_cpu,
       quantile_disc(cpu, 0.95) AS p95_cpu, count(*) FILTER (cpu >= 60) AS n_high,
       (count(DISTINCT period_time::DATE) FILTER (cpu >= 60))::INT AS n_high_days,
       first(period_time ORDER BY cpu DESC, period_time) AS peak_time
FROM current_rows
WHERE cpu IS NOT NULL
GROUP BY ALL
HAVING peak_cpu >= 60 AND p95_cpu < 60
