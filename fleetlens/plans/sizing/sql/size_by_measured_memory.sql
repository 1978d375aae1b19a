WITH memory_peaks AS (
    SELECT instance_id, max(sample_value) AS peak_memory
    FROM metric_samples
    WHERE metric_namespace = 'Custom/Agent' AND metric_name = 'mem_used_percent'
      AND unit = 'Percent' AND sample_value BETWEEN 0 AND 100
    GROUP BY ALL
), cpu_peaks AS (
    SELECT instance_id, max(sample_value) AS peak_cpu FROM cpu_samples GROUP BY ALL
)
SELECT instance_id, account_id, m.region_code, m.instance_type, peak_cpu, peak_memory,
       peak_memory * o.memory_gib / 100 AS used_gib, t.instancetype AS target_type,
       730 * (o.price - t.price) AS monthly_saving
FROM latest_listings m
JOIN memory_peaks USING (instance_id)
JOIN cpu_peaks USING (instance_id)
JOIN list_offers o ON o.instancetype = m.instance_type AND o.region_code = m.region_code
LEFT JOIN list_offers t
  ON t.region_code = m.region_code AND t.vcpu > 0 AND t.memory_gib > 0
 AND peak_cpu * o.vcpu < 60 * t.vcpu AND peak_memory * o.memory_gib < 80 * t.memory_gib
WHERE state_name = 'running' AND o.vcpu > 0 AND o.memory_gib > 0
QUALIFY row_number() OVER (
    PARTITION BY instance_id
    ORDER BY t.price, t.instancetype != m.instance_type, t.instancetype) = 1
