SELECT * EXCLUDE (n_metrics, complete, run_date)
FROM daily_runs
WHERE run_date = DATE '2025-03-31' AND complete
