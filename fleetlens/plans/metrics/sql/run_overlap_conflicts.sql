SELECT instanceid, period_time, count(DISTINCT file_path)::INT AS n_runs,
       first(cpu ORDER BY file_path) AS first_cpu, last(cpu ORDER BY file_path) AS last_cpu,
       first(instancetype ORDER BY file_path) AS first_type,
       last(instancetype ORDER BY file_path) AS last_type
FROM typed_archive
WHERE statistic = 'Maximum' AND period_time IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT (cpu, instancetype)) > 1
