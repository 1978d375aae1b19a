-- The maxima of each machine and half hour, with the number of metrics that it holds.
SELECT instance_id, time_bucket(INTERVAL 30 MINUTE, sampled_at) AS period_time,
       max(sample_value) FILTER (metric_name = 'CPUUtilization') AS cpuutilization,
       max(sample_value) FILTER (metric_name = 'NetworkIn') AS networkin,
       max(sample_value) FILTER (metric_name = 'NetworkOut') AS networkout,
       max(sample_value) FILTER (metric_name = 'DiskReadOps') AS diskreadops,
       max(sample_value) FILTER (metric_name = 'DiskWriteOps') AS diskwriteops,
       max(sample_value) FILTER (metric_name = 'CPUCreditBalance') AS cpucreditbalance,
       max(sample_value) FILTER (metric_name = 'CPUSurplusCreditBalance')
           AS cpusurpluscreditbalance,
       count(DISTINCT metric_name) AS n_metrics
FROM usable_samples
GROUP BY ALL
