SELECT * EXCLUDE (n_metrics)
FROM period_maxima
