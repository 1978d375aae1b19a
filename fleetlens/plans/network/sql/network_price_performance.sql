SELECT region_code, instancetype, regional_bandwidth / 1e9 AS median_gbps, price, claimed_gbps,
       CASE WHEN claimed_gbps > 0 THEN median_gbps / claimed_gbps END AS claim_share,
       median_gbps / price AS gbps_per_price,
       (row_number() OVER (
           PARTITION BY region_code ORDER BY gbps_per_price DESC, instancetype))::INT AS position
FROM regional_bandwidths JOIN list_offers USING (region_code, instancetype)
