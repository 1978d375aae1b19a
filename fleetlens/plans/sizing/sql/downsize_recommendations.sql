SELECT instanceid, accountid, region_code, m.instancetype, peak_cpu, t.instancetype AS target_type,
       peak_cpu * m.vcpu / t.vcpu AS projected_cpu, m.price AS current_price,
       t.price AS target_price, 730 * (m.price - t.price) AS monthly_saving
FROM priced_machines m JOIN list_offers t USING (region_code, family)
WHERE peak_cpu < 60 AND m.vcpu > 0 AND t.vcpu > 0 AND t.price < m.price
  AND peak_cpu * m.vcpu < 60 * t.vcpu
QUALIFY row_number() OVER (PARTITION BY instanceid ORDER BY t.price, t.instancetype) = 1
