SELECT instance_id, sampled_at, sample_value
FROM usable_samples
WHERE metric_name = 'CPUUtilization'
