SELECT instance_id, metric_name, sampled_at, sample_value
FROM judged_samples
WHERE fault IS NULL
