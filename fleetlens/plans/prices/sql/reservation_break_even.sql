WITH options AS (
    SELECT instance_type, region_code, leasecontractlength, purchaseoption,
           coalesce(min(priceperunit) FILTER (unit = 'Hrs'), 0) AS hourly_fee,
           coalesce(min(priceperunit) FILTER (unit = 'Quantity'), 0) AS upfront_fee
    FROM plain_rates
    WHERE termtype = 'Reserved' AND leasecontractlength IN ('1yr', '3yr')
      AND purchaseoption IS NOT NULL AND unit IN ('Hrs', 'Quantity')
    GROUP BY ALL
    HAVING count(priceperunit) = count(*)
)
SELECT instance_type, region_code, o.leasecontractlength, o.purchaseoption,
       price AS on_demand_price, hourly_fee, upfront_fee,
       hourly_fee + upfront_fee / if(o.leasecontractlength = '1yr', 8760, 3 * 8760)
           AS effective_hourly,
       effective_hourly / price AS break_even_share
FROM options o JOIN list_offers USING (instance_type, region_code)
