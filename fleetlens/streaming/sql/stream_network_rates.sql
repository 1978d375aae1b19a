SELECT instance_id, sampled_at,
       max(sample_value) FILTER (metric_name = 'NetworkIn') AS networkin,
       max(sample_value) FILTER (metric_name = 'NetworkOut') AS networkout,
       networkin / 60 / 1024 / 1024 * 8 + networkout / 60 / 1024 / 1024 * 8 AS mbps
FROM usable_samples
GROUP BY instance_id, sampled_at
HAVING mbps IS NOT NULL
