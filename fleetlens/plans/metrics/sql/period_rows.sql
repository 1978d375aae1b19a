-- The latest run's maxima for each machine and half hour.
SELECT *
FROM typed_archive
WHERE statistic = 'Maximum' AND accountid IS NOT NULL AND period_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY instanceid, period_time ORDER BY file_path DESC) = 1
