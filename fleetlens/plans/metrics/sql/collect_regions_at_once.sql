SELECT region_code, account_id AS accountid, count(DISTINCT instance_id) AS n_running,
       count(DISTINCT instanceid) AS n_collected, count(instanceid) AS n_rows,
       min(period_time) AS first_period, max(period_time) AS last_period,
       max(cpuutilization) AS maxcpu
FROM collected_machines LEFT JOIN collect_metrics ON instanceid = instance_id
GROUP BY 1, 2
