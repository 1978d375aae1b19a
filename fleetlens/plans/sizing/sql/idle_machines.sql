SELECT instanceid, accountid, az, instancetype, instancetags, n_periods, peak_cpu, peak_iops,
       peak_mbps, 730 * price AS monthly_cost
FROM priced_machines
WHERE n_periods >= 48 AND peak_cpu < 5
  AND (peak_iops < 1 OR peak_iops IS NULL) AND (peak_mbps < 1 OR peak_mbps IS NULL)
