WITH recent AS (
    SELECT *, time_bucket(INTERVAL 30 MINUTE, sampled_at) AS period_time
    FROM usable_samples
    WHERE sampled_at >= TIMESTAMP '2025-03-26' AND sampled_at < TIMESTAMP '2025-03-31'
), machines AS (
    SELECT instance_id, count(*)::INT AS n_metrics,
           first(metric_name ORDER BY n_present, metric_name) AS worst_metric
    FROM (SELECT instance_id, metric_name, count(DISTINCT period_time) AS n_present
          FROM recent GROUP BY ALL)
    GROUP BY ALL
), periods AS (
    SELECT instance_id, period_time, count(DISTINCT metric_name) AS n_held,
           max(sample_value) FILTER (metric_name = 'CPUUtilization') AS cpu
    FROM recent GROUP BY ALL
)
SELECT instance_id, n_metrics, count(*)::INT AS n_periods,
       (count(*) FILTER (n_held < n_metrics))::INT AS n_dropped, worst_metric,
       max(cpu) FILTER (n_held = n_metrics) AS kept_peak_cpu,
       max(cpu) FILTER (n_held < n_metrics) AS dropped_peak_cpu
FROM periods JOIN machines USING (instance_id)
GROUP BY ALL
HAVING n_dropped > 0
