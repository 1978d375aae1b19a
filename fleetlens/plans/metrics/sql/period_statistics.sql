SELECT instance_id, metric_name, date_trunc('hour', sampled_at) AS period_time,
       min(sample_value) AS minimum, max(sample_value) AS maximum, avg(sample_value) AS average,
       sum(sample_value) AS total, count(*) AS sample_count
FROM (SELECT DISTINCT * FROM usable_samples)
GROUP BY ALL
