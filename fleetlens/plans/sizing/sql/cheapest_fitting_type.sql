WITH machines AS (
    SELECT * REPLACE (coalesce(peak_mbps, 0) AS peak_mbps, coalesce(peak_iops, 0) AS peak_iops)
    FROM priced_machines
), tested AS (
    SELECT * FROM list_offers JOIN type_bandwidths USING (instancetype)
)
SELECT instanceid, region_code, m.instancetype, p95_cpu, peak_mbps, peak_iops,
       first(t.instancetype ORDER BY t.price, t.instancetype) AS target_type,
       count(*)::INT AS n_candidates, 730 * max(m.price - t.price) AS monthly_saving
FROM machines m JOIN tested t USING (region_code)
WHERE m.vcpu > 0 AND t.vcpu > 0 AND t.price < m.price AND p95_cpu * m.vcpu < 60 * t.vcpu
  AND t.memory_gib >= m.memory_gib AND bandwidth >= peak_mbps * 1048576
  AND (peak_iops <= 0 OR has_disk)
GROUP BY ALL
