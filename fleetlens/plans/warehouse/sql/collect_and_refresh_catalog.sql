WITH landed AS (
    SELECT *, make_timestamp(epoch_us(uploaded_at))::DATE AS day FROM parsed_tests
    WHERE output IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY account_id, day, instance_type ORDER BY uploaded_at DESC, test_id DESC) = 1
), stored(table_name, partition_name, machine_type, value) AS (
    SELECT 'metrics', coalesce(statistic || strftime(run_date, '/%Y/%m/%d'), 'unknown'),
           instancetype, cpuutilization
    FROM typed_archive
    WHERE (statistic = 'Maximum' AND run_date = DATE '2025-03-31') IS NOT TRUE
    UNION ALL
    SELECT 'metrics', 'Maximum/2025/03/31', instancetype, cpuutilization FROM collect_metrics
    UNION ALL
    SELECT 'network', strftime(day, '%Y/%m/%d'), instance_type, list_max(rates) FROM landed
    UNION ALL
    SELECT 'prices', 'all', instance_type, priceperunit FROM ingest_price_list
)
SELECT table_name, partition_name, count(*) AS n_rows, count(DISTINCT machine_type) AS n_types,
       max(value) AS max_value
FROM stored
GROUP BY ALL
