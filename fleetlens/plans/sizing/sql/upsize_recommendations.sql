SELECT instanceid, accountid, m.region_code, m.instancetype, p95_cpu, t.instancetype AS target_type,
       p95_cpu * m.vcpu / t.vcpu AS projected_cpu, 730 * (t.price - m.price) AS monthly_extra
FROM priced_machines m
LEFT JOIN list_offers t
  ON t.region_code = m.region_code AND t.family = m.family AND p95_cpu * m.vcpu < 60 * t.vcpu
WHERE p95_cpu >= 90 AND m.vcpu > 0
QUALIFY row_number() OVER (PARTITION BY instanceid ORDER BY t.price, t.instancetype) = 1
