WITH recent AS (
    SELECT DISTINCT *, count(DISTINCT metric_name) OVER (PARTITION BY instance_id) AS n_reported
    FROM usable_samples
    WHERE sampled_at >= TIMESTAMP '2025-03-26' AND sampled_at < TIMESTAMP '2025-03-31'
), hours AS (
    SELECT instance_id, date_trunc('hour', sampled_at) AS period_time,
           avg(sample_value) FILTER (metric_name = 'CPUUtilization') AS cpuutilization,
           avg(sample_value) FILTER (metric_name = 'NetworkIn') AS networkin,
           avg(sample_value) FILTER (metric_name = 'NetworkOut') AS networkout,
           avg(sample_value) FILTER (metric_name = 'DiskReadOps') AS diskreadops,
           avg(sample_value) FILTER (metric_name = 'DiskWriteOps') AS diskwriteops,
           avg(sample_value) FILTER (metric_name = 'CPUCreditBalance') AS cpucreditbalance,
           avg(sample_value) FILTER (metric_name = 'CPUSurplusCreditBalance')
               AS cpusurpluscreditbalance
    FROM recent
    GROUP BY ALL
    HAVING count(DISTINCT metric_name) = max(n_reported)
)
SELECT instance_id AS instanceid, period_time, account_id AS accountid, az,
       instance_type AS instancetype, instancetags,
       coalesce(root_device_type = 'ebs', false) AS ebsbacked, volumeids,
       launch_time AS instancelaunchtime, hours.* EXCLUDE (instance_id, period_time),
       'Average' AS statistic, 60 AS period_minutes
FROM collected_machines JOIN hours USING (instance_id)
