SELECT instance_type, region_code, ratecode, family, vcpu, memory_gib,
       if(storage_text = 'EBS only', 0, try_cast(disks.n AS BIGINT) * try_cast(disks.gb AS BIGINT))
           AS local_disk_gb,
       claimed_gbps, coalesce(network_performance LIKE 'Up to%', false) AS is_burst, price,
       CASE WHEN vcpu > 0 THEN price / vcpu END AS price_per_vcpu,
       CASE WHEN memory_gib > 0 THEN price / memory_gib END AS price_per_gib
FROM (SELECT *, regexp_extract(replace(storage_text, ',', ''), '^(\d+) x (\d+)', ['n', 'gb']) disks
      FROM list_offers)
