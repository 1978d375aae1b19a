SELECT *
FROM period_rows
QUALIFY period_time = max(period_time) OVER (PARTITION BY instanceid)
