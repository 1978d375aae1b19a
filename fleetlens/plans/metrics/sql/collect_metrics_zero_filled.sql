SELECT instanceid, period_time, accountid, az, instancetype,
       coalesce(COLUMNS('^(cpu|network|disk).*'), 0) AS '\0',
       (7 - n_metrics)::INT AS n_filled
FROM daily_runs
WHERE run_date = DATE '2025-03-31'
