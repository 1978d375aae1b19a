WITH counts AS (
    UNPIVOT (
        SELECT 'metrics' AS table_name,
               coalesce(statistic || strftime(run_date, '/%Y/%m/%d'), 'unknown') AS partition_name,
               count(*) AS n_rows, count(COLUMNS(a.*))
        FROM metric_archive a
        JOIN (SELECT DISTINCT file_path, statistic, run_date FROM typed_archive) USING (file_path)
        GROUP BY ALL
    ) ON COLUMNS(* EXCLUDE (table_name, partition_name, n_rows))
    UNION ALL
    UNPIVOT (
        SELECT 'network' AS table_name,
               coalesce(strftime(make_timestamp(test_start.timesecs * 1000000), '%Y/%m/%d'),
                        'unknown') AS partition_name,
               count(*) AS n_rows, count(COLUMNS(*))
        FROM network_docs
        GROUP BY ALL
    ) ON COLUMNS(* EXCLUDE (table_name, partition_name, n_rows))
    UNION ALL
    UNPIVOT (
        SELECT 'prices' AS table_name, 'all' AS partition_name, count(*) AS n_rows,
               count(COLUMNS(*))
        FROM price_list
    ) ON COLUMNS(* EXCLUDE (table_name, partition_name, n_rows))
)
SELECT table_name, partition_name, n_rows, list(name ORDER BY name) AS column_names
FROM counts
WHERE value > 0
GROUP BY ALL
