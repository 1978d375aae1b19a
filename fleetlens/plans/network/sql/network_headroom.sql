SELECT instanceid, instancetype, region_code, peak_mbps,
       coalesce(regional_bandwidth, bandwidth) / 1048576 AS capacity_mbps,
       CASE WHEN bandwidth IS NULL THEN 'untested' WHEN regional_bandwidth IS NULL THEN 'type'
            ELSE 'region' END AS basis,
       CASE WHEN capacity_mbps > 0 THEN peak_mbps / capacity_mbps END AS used_share
FROM machine_usage
LEFT JOIN regional_bandwidths USING (region_code, instancetype)
LEFT JOIN type_bandwidths USING (instancetype)
WHERE peak_mbps IS NOT NULL
