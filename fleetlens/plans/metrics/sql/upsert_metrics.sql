SELECT statistic, instanceid, period_time, run_date, accountid, az, instancetype, instancetags,
       COLUMNS('^(cpu|network|disk).+'),
       (count(DISTINCT file_path) OVER (PARTITION BY statistic, instanceid, period_time))::INT
           AS n_versions
FROM typed_archive
WHERE statistic IS NOT NULL AND period_time IS NOT NULL
QUALIFY row_number()
    OVER (PARTITION BY statistic, instanceid, period_time ORDER BY file_path DESC) = 1
