SELECT instance_id, account_id, az, instance_type, price,
       max(sample_value) AS peak_cpu, max(sampled_at) AS last_sample
FROM cpu_samples
JOIN latest_listings USING (instance_id)
JOIN list_offers USING (instance_type, region_code)
WHERE state_name = 'running'
GROUP BY ALL
HAVING peak_cpu < 60
