WITH sized AS (
    SELECT region_code, instance_type, vcpu, memory_gib, price
    FROM list_offers
    WHERE vcpu IS NOT NULL AND memory_gib IS NOT NULL
)
SELECT own.*, count(b.price)::INT AS n_better,
       first(b.instance_type ORDER BY b.price, b.vcpu DESC, b.memory_gib DESC, b.instance_type)
           AS best_type,
       min(b.price) AS best_price
FROM sized own
LEFT JOIN sized b
  ON b.region_code = own.region_code
 AND b.price <= own.price AND b.vcpu >= own.vcpu AND b.memory_gib >= own.memory_gib
 AND (b.price, b.vcpu, b.memory_gib) != (own.price, own.vcpu, own.memory_gib)
GROUP BY ALL
